-- Per symbol, UTC hour and feed: ticks counted by whole-second wait to the next move; null wait: no move within 20 s.
WITH {moves},
feeds AS (
  SELECT symbol, t_us, 'higher' AS feed, higher_us AS hit_us FROM hits
  UNION ALL
  SELECT symbol, t_us, 'lower' AS feed, lower_us AS hit_us FROM hits)
SELECT symbol,
       to_timestamp(0) + to_microseconds((floor(t_us / 3600000000) * 3600000000)::BIGINT) AS hour,
       feed,
       (floor(hit_us / 1000000) - floor(t_us / 1000000))::INTEGER AS wait_seconds,
       count(*) AS ticks
FROM feeds
GROUP BY ALL
