-- Windows with late ticks: statistics over all ticks and over those that were in time.
WITH {payloads},
accepted AS (SELECT c.*, p.received_at FROM classified c JOIN tick_payloads p USING (msg_offset) WHERE reason IS NULL),
marks AS (
  SELECT received_at, max(top) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND AS watermark
  FROM (SELECT received_at, max(event_time) AS top FROM accepted WHERE received_at IS NOT NULL GROUP BY received_at)),
lengths(label, len_us) AS (VALUES
  ('30s', 30000000), ('1m', 60000000), ('5m', 300000000), ('15m', 900000000), ('30m', 1800000000), ('1h', 3600000000)),
placed AS (
  SELECT a.symbol, a.price, l.label, (epoch_us(a.event_time) // l.len_us + 1) * l.len_us AS end_us,
         coalesce((epoch_us(a.event_time) // l.len_us + 1) * l.len_us <= epoch_us(m.watermark), false) AS late
  FROM accepted a LEFT JOIN marks m USING (received_at) CROSS JOIN lengths l)
SELECT symbol, label AS "window", to_timestamp(0) + to_microseconds(end_us) AS "timestamp",
       avg(price) AS avg_price, stddev_samp(price) AS std_price,
       avg(price) FILTER (WHERE NOT late) AS live_avg_price, stddev_samp(price) FILTER (WHERE NOT late) AS live_std_price,
       count(*) FILTER (WHERE late) AS late_ticks
FROM placed GROUP BY symbol, label, end_us HAVING count(*) FILTER (WHERE late) > 0
