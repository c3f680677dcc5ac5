-- The tick table written by the ingest job: accepted payloads as typed ticks.
WITH {payloads}
SELECT msg_offset, symbol, price, event_time, time_source FROM classified WHERE reason IS NULL
