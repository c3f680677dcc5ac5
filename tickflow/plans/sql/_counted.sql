-- Counted ticks: usable rows, each message offset once, time in epoch microseconds.
counted AS (
  SELECT DISTINCT msg_offset, symbol, price, epoch_us(event_time) AS t_us
  FROM ticks
  WHERE symbol IS NOT NULL AND price IS NOT NULL AND event_time IS NOT NULL),
lengths(label, len_us, rank) AS (VALUES
  ('30s', 30000000, 0), ('1m', 60000000, 1), ('5m', 300000000, 2),
  ('15m', 900000000, 3), ('30m', 1800000000, 4), ('1h', 3600000000, 5)),
stats AS (
  SELECT symbol, label, (t_us // len_us + 1) * len_us AS end_us,
         avg(price) AS avg_price, stddev_samp(price) AS std_price
  FROM counted CROSS JOIN lengths
  GROUP BY symbol, label, (t_us // len_us + 1) * len_us),
z_previous AS (
  SELECT c.msg_offset, c.symbol, c.t_us, s.label, s.end_us,
         CASE WHEN s.std_price <> 0 THEN (c.price - s.avg_price) / s.std_price END AS zscore_price
  FROM counted c CROSS JOIN lengths l
  JOIN stats s ON s.symbol = c.symbol AND s.label = l.label AND s.end_us = c.t_us // l.len_us * l.len_us),
z_boundary AS (SELECT * FROM z_previous WHERE t_us = end_us)
