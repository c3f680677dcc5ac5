-- Every tick scored against each length's preceding window.
WITH {counted}
SELECT msg_offset, symbol, to_timestamp(0) + to_microseconds(t_us) AS "timestamp", label AS "window",
       to_timestamp(0) + to_microseconds(end_us) AS window_end, zscore_price
FROM z_previous
