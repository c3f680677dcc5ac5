-- Quotes of the first poller beside the second poller's latest quote of the same symbol.
WITH {payloads},
quotes AS (SELECT * FROM classified WHERE reason IS NULL),
other AS (
  SELECT symbol, event_time, max(msg_offset) AS msg_offset, arg_max(price, msg_offset) AS price
  FROM quotes WHERE time_source = 'event_time' GROUP BY symbol, event_time)
SELECT q.msg_offset, q.symbol, q.event_time AS timestamp, q.price, o.msg_offset AS other_offset,
       o.event_time AS other_time, o.price AS other_price, q.price - o.price AS difference
FROM (SELECT * FROM quotes WHERE time_source = 'timestamp') q
ASOF LEFT JOIN other o ON q.symbol = o.symbol AND q.event_time >= o.event_time
