-- Copies, missing fields, delay percentiles and longest silence of each symbol.
WITH once AS (
  SELECT msg_offset, count(*) AS rows, any_value(symbol) AS symbol, any_value(price) AS price,
         any_value(event_time) AS event_time, any_value(ingested_at) AS ingested_at
  FROM ticks GROUP BY msg_offset),
counts AS (
  SELECT symbol, count(*) AS ticks, sum(rows - 1)::BIGINT AS copies, count(*) FILTER (WHERE price IS NULL) AS null_prices,
         count(*) FILTER (WHERE event_time IS NULL) AS null_times
  FROM once GROUP BY symbol),
delays AS (
  SELECT symbol, epoch_us(ingested_at) - epoch_us(event_time) AS delay,
         epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY symbol ORDER BY event_time) AS silence
  FROM once WHERE event_time IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY delay) AS place, count(*) OVER (PARTITION BY symbol) AS n FROM delays),
timed AS (
  SELECT symbol, min(delay) FILTER (WHERE 100 * place >= 50 * n) / 1e6 AS median_delay,
         min(delay) FILTER (WHERE 100 * place >= 99 * n) / 1e6 AS p99_delay, max(silence) / 1e6 AS longest_silence
  FROM ranked GROUP BY symbol)
SELECT c.*, median_delay::DOUBLE AS median_delay, p99_delay::DOUBLE AS p99_delay, longest_silence::DOUBLE AS longest_silence
FROM counts c LEFT JOIN timed t ON c.symbol IS NOT DISTINCT FROM t.symbol
