-- Whole-second waits to the next higher and next lower price within 20 s.
WITH {moves}
SELECT symbol, to_timestamp(0) + to_microseconds(t_us) AS "timestamp", price, higher_window, lower_window
FROM moves
