-- The tick table with re-delivered copies removed.
SELECT DISTINCT msg_offset, symbol, price, event_time, ingested_at FROM ticks
