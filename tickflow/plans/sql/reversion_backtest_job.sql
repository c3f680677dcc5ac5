-- Purchases at scores of at most -3 while nothing is held, each sold at the next score of at least 0.
WITH {counted},
signals AS (
  SELECT z.symbol, z.label, z.t_us, z.msg_offset, c.price, round(z.zscore_price, 6) <= -3 AS low
  FROM z_previous z JOIN (SELECT DISTINCT msg_offset, price FROM counted) c USING (msg_offset)
  WHERE isfinite(z.zscore_price) AND (round(z.zscore_price, 6) <= -3 OR round(z.zscore_price, 6) >= 0)),
turns AS (
  SELECT * FROM signals
  QUALIFY low IS DISTINCT FROM lag(low) OVER (PARTITION BY symbol, label ORDER BY t_us, msg_offset)),
trades AS (
  SELECT *, lead(msg_offset) OVER w AS exit_offset, lead(t_us) OVER w AS exit_us, lead(price) OVER w AS exit_price
  FROM turns WINDOW w AS (PARTITION BY symbol, label ORDER BY t_us, msg_offset))
SELECT symbol, label AS "window", msg_offset AS entry_offset, to_timestamp(0) + to_microseconds(t_us) AS entered,
       price AS entry_price, exit_offset, to_timestamp(0) + to_microseconds(exit_us) AS exited, exit_price,
       CASE WHEN price <> 0 THEN exit_price / price - 1 END AS gain
FROM trades WHERE low
