-- Counted ticks and lengths whose window had closed when the tick arrived.
WITH {arrival},
per_length AS (
  SELECT m.*, l.label, (epoch_us(m.event_time) // l.len_us + 1) * l.len_us AS end_us
  FROM marked m CROSS JOIN lengths l)
SELECT msg_offset, symbol, event_time, ingested_at, label AS "window",
       to_timestamp(0) + to_microseconds(end_us) AS window_end, watermark
FROM per_length WHERE end_us <= epoch_us(watermark)
