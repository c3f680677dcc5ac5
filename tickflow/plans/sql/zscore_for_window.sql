-- Per message, the first 30s entry, kept when its score is not null.
WITH {zscore_messages},
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY msg_offset ORDER BY entry) AS rn FROM flat WHERE "window" = '30s')
SELECT msg_offset, symbol, "timestamp", zscore_price FROM firsts WHERE rn = 1 AND zscore_price IS NOT NULL
