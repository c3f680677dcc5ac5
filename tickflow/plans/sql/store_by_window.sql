-- Routed store: first entry per message and label, non-null scores, latest message per key.
WITH {zscore_messages},
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY msg_offset, "window" ORDER BY entry) AS rn FROM flat),
docs AS (
  SELECT 'zscore_' || "window" AS collection, symbol, "timestamp", zscore_price, msg_offset
  FROM firsts WHERE rn = 1 AND zscore_price IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY collection, symbol, "timestamp" ORDER BY msg_offset DESC) AS rk FROM docs)
SELECT collection, symbol, "timestamp", zscore_price, msg_offset FROM ranked WHERE rk = 1
