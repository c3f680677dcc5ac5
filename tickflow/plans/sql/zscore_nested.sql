-- Boundary z-scores per symbol and time, by length then score with nulls last.
WITH {counted}
SELECT z.symbol, to_timestamp(0) + to_microseconds(z.t_us) AS "timestamp",
       list({'window': z.label, 'zscore_price': z.zscore_price}
            ORDER BY l.rank, z.zscore_price ASC NULLS LAST) AS zscores
FROM z_boundary z JOIN lengths l ON l.label = z.label
GROUP BY z.symbol, z.t_us
