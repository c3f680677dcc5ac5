-- First, greatest, least and last price of each window.
WITH {counted}
SELECT symbol, label AS "window", to_timestamp(0) + to_microseconds((t_us // len_us + 1) * len_us) AS "timestamp",
       first(price ORDER BY t_us, msg_offset) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY t_us, msg_offset) AS close, count(*) AS ticks
FROM counted CROSS JOIN lengths GROUP BY symbol, label, t_us // len_us, len_us
