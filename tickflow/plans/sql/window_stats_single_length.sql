-- Statistics of the 30 s windows only.
WITH {counted}
SELECT symbol, label AS "window", to_timestamp(0) + to_microseconds(end_us) AS "timestamp",
       avg_price, std_price
FROM stats WHERE label = '30s'
