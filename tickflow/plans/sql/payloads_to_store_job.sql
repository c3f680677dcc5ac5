-- Store built from payloads: previous-window scores of accepted ticks, latest tick per key.
WITH {payloads},
lengths(label, len_us) AS (VALUES
  ('30s', 30000000), ('1m', 60000000), ('5m', 300000000),
  ('15m', 900000000), ('30m', 1800000000), ('1h', 3600000000)),
t AS (SELECT msg_offset, symbol, price, epoch_us(event_time) AS t_us FROM classified WHERE reason IS NULL),
s AS (
  SELECT symbol, label, (t_us // len_us + 1) * len_us AS end_us, avg(price) AS avg_price, stddev_samp(price) AS std_price
  FROM t CROSS JOIN lengths GROUP BY symbol, label, (t_us // len_us + 1) * len_us),
z AS (
  SELECT 'zscore_' || s.label AS collection, t.symbol, t.t_us, t.msg_offset,
         CASE WHEN s.std_price <> 0 THEN (t.price - s.avg_price) / s.std_price END AS zscore_price
  FROM t CROSS JOIN lengths l
  JOIN s ON s.symbol = t.symbol AND s.label = l.label AND s.end_us = t.t_us // l.len_us * l.len_us),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY collection, symbol, t_us ORDER BY msg_offset DESC) AS rk
  FROM z WHERE zscore_price IS NOT NULL)
SELECT collection, symbol, to_timestamp(0) + to_microseconds(t_us) AS "timestamp", zscore_price, msg_offset
FROM ranked WHERE rk = 1
