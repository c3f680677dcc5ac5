-- Counted ticks scored against the latest published statistics ending at their time.
WITH {stat_messages},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, "window", "timestamp" ORDER BY msg_offset DESC, entry DESC) AS rn
  FROM flat),
latest AS (SELECT * FROM ranked WHERE rn = 1),
counted AS (
  SELECT DISTINCT msg_offset, symbol, price, event_time FROM ticks
  WHERE symbol IS NOT NULL AND price IS NOT NULL AND event_time IS NOT NULL)
SELECT c.msg_offset, c.symbol, c.event_time AS "timestamp", s."window",
       CASE WHEN s.std_price <> 0 THEN (c.price - s.avg_price) / s.std_price END AS zscore_price
FROM counted c JOIN latest s ON s.symbol = c.symbol AND s."timestamp" = c.event_time
