-- Symbols sharing one code once case, whitespace, separators, invisible characters and punctuation are ignored.
WITH per_symbol AS (
  SELECT symbol, count(DISTINCT msg_offset) AS ticks,
         upper(regexp_replace(symbol, '[\t\n\x0B\f\r \p{Z}\p{Cf}\p{P}]', '', 'g')) AS code
  FROM ticks
  WHERE symbol IS NOT NULL
  GROUP BY symbol),
per_code AS (
  SELECT code, count(*) AS variants, first(symbol ORDER BY ticks DESC, symbol DESC) AS main_symbol
  FROM per_symbol
  GROUP BY code
  HAVING count(*) > 1)
SELECT s.code, c.main_symbol, s.symbol, s.ticks, c.variants
FROM per_symbol s JOIN per_code c USING (code)
