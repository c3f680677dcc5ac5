-- Ticks on a window end scored against the window ending there.
WITH {counted}
SELECT msg_offset, symbol, to_timestamp(0) + to_microseconds(t_us) AS "timestamp", label AS "window",
       zscore_price
FROM z_boundary
