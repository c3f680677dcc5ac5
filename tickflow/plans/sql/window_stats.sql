-- Mean and sample deviation per symbol, window length and tumbling window.
WITH {counted}
SELECT symbol, label AS "window", to_timestamp(0) + to_microseconds(end_us) AS "timestamp",
       avg_price, std_price
FROM stats
