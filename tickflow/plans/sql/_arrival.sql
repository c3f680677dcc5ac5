-- Counted ticks with the watermark met on arrival: latest earlier event time minus 10 s.
counted AS (
  SELECT DISTINCT msg_offset, symbol, price, event_time, ingested_at FROM ticks
  WHERE symbol IS NOT NULL AND price IS NOT NULL AND event_time IS NOT NULL),
arrivals AS (
  SELECT ingested_at, max(event_time) AS top FROM ticks WHERE event_time IS NOT NULL GROUP BY ingested_at),
marks AS (
  SELECT ingested_at,
         max(top) OVER (ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 10 SECOND AS watermark
  FROM arrivals),
marked AS (SELECT c.*, m.watermark FROM counted c JOIN marks m USING (ingested_at)),
lengths(label, len_us, rank) AS (VALUES
  ('30s', 30000000, 0), ('1m', 60000000, 1), ('5m', 300000000, 2),
  ('15m', 900000000, 3), ('30m', 1800000000, 4), ('1h', 3600000000, 5))
