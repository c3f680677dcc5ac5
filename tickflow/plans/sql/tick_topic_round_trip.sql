-- Deduplicated ticks, as they come back from the tick topic.
SELECT DISTINCT msg_offset, symbol, price, event_time FROM ticks
