-- Distinct ticks and their earliest later higher and lower tick within 20 s.
pts AS (
  SELECT DISTINCT symbol, epoch_us(event_time) AS t_us, price
  FROM ticks
  WHERE symbol IS NOT NULL AND price IS NOT NULL AND event_time IS NOT NULL),
hits AS (
  SELECT a.symbol, a.t_us, a.price,
         min(b.t_us) FILTER (WHERE b.price > a.price) AS higher_us,
         min(b.t_us) FILTER (WHERE b.price < a.price) AS lower_us
  FROM pts a LEFT JOIN pts b
    ON b.symbol = a.symbol AND b.t_us > a.t_us AND b.t_us <= a.t_us + 20000000
  GROUP BY a.symbol, a.t_us, a.price),
moves AS (
  SELECT symbol, t_us, price,
         coalesce(floor(higher_us / 1000000) - floor(t_us / 1000000), 20)::DOUBLE AS higher_window,
         coalesce(floor(lower_us / 1000000) - floor(t_us / 1000000), 20)::DOUBLE AS lower_window
  FROM hits)
