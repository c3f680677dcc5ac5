-- Scores by length and band, with the side on which the price moved first.
WITH {counted}, {moves},
finite AS (
  SELECT z.label, least(4, greatest(-5, floor(round(z.zscore_price, 6))))::INT AS band, h.higher_us, h.lower_us
  FROM z_previous z JOIN counted c USING (msg_offset)
  JOIN hits h ON h.symbol = c.symbol AND h.t_us = c.t_us AND h.price = c.price
  WHERE isfinite(z.zscore_price))
SELECT label AS "window", band, count(*) AS ticks,
       count(*) FILTER (WHERE higher_us IS NOT NULL AND (lower_us IS NULL OR lower_us > higher_us)) AS higher_first,
       count(*) FILTER (WHERE lower_us IS NOT NULL AND (higher_us IS NULL OR higher_us > lower_us)) AS lower_first
FROM finite GROUP BY label, band
