-- Latest statistics per symbol, window and end.
WITH {stat_messages},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, "window", "timestamp" ORDER BY msg_offset DESC, entry DESC) AS rn
  FROM flat)
SELECT symbol, "window", "timestamp", avg_price, std_price, msg_offset FROM ranked WHERE rn = 1
