-- Statistics regrouped per symbol and window end, entries in length order.
WITH {counted}
SELECT s.symbol, to_timestamp(0) + to_microseconds(s.end_us) AS "timestamp",
       list({'window': s.label, 'avg_price': s.avg_price, 'std_price': s.std_price} ORDER BY l.rank) AS stats
FROM stats s JOIN lengths l ON l.label = s.label
GROUP BY s.symbol, s.end_us
