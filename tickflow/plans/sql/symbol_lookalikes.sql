-- All pairs of symbols, compared letter by letter.
WITH counts AS (SELECT symbol, count(DISTINCT msg_offset) AS ticks FROM ticks WHERE symbol IS NOT NULL GROUP BY symbol),
pairs AS (
  SELECT a.symbol AS s, b.symbol AS b, a.ticks, b.ticks AS busy_ticks
  FROM counts a JOIN counts b ON b.ticks >= 10 * a.ticks),
apart AS (
  SELECT *, list_filter(range(1, length(s) + 1), lambda i: substring(s, i, 1) <> substring(b, i, 1)) AS places
  FROM pairs WHERE length(s) = length(b)),
replaced AS (
  SELECT * FROM apart
  WHERE len(places) = 1 AND regexp_full_match(substring(b, places[1], 1), '\p{L}')
    AND NOT (regexp_full_match(substring(b, places[1], 1) || substring(s, places[1], 1), '[A-Za-z]{2}')
             AND lower(substring(b, places[1], 1)) = lower(substring(s, places[1], 1)))),
repeated AS (
  SELECT DISTINCT s, b, ticks, busy_ticks
  FROM pairs, range(1, 65) AS starts(start), range(1, 65) AS sizes(size), range(2, 65) AS times(n)
  WHERE length(s) > length(b) AND start + size <= length(b) + 1 AND length(s) = length(b) + (n - 1) * size
    AND s = substring(b, 1, start - 1) || repeat(substring(b, start, size), n) || substring(b, start + size))
SELECT s AS symbol, b AS busy_symbol, 'replaced' AS kind, ticks, busy_ticks FROM replaced
UNION ALL SELECT s, b, 'repeated', ticks, busy_ticks FROM repeated
