-- Time-to-move as a higher feed and a lower feed.
WITH {moves}
SELECT 'higher' AS feed, symbol, to_timestamp(0) + to_microseconds(t_us) AS "timestamp", price, higher_window AS wait FROM moves
UNION ALL
SELECT 'lower' AS feed, symbol, to_timestamp(0) + to_microseconds(t_us) AS "timestamp", price, lower_window AS wait FROM moves
