-- Runs of finite scores of at least 3 or at most -3, per symbol and length in tick order.
WITH {counted},
finite AS (
  SELECT symbol, label, t_us, msg_offset, round(zscore_price, 6) AS z FROM z_previous WHERE isfinite(zscore_price)),
levelled AS (SELECT *, CASE WHEN z >= 3 THEN 'high' WHEN z <= -3 THEN 'low' ELSE '' END AS direction FROM finite),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, label ORDER BY t_us, msg_offset)
            - row_number() OVER (PARTITION BY symbol, label, direction ORDER BY t_us, msg_offset) AS run
  FROM levelled)
SELECT symbol, label AS "window", first(msg_offset ORDER BY t_us, msg_offset) AS first_offset, direction,
       to_timestamp(0) + to_microseconds(min(t_us)) AS started, to_timestamp(0) + to_microseconds(max(t_us)) AS ended,
       count(*) AS ticks, CASE direction WHEN 'high' THEN max(z) ELSE min(z) END AS peak_zscore
FROM numbered WHERE direction <> '' GROUP BY symbol, label, direction, run
