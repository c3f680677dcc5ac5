-- Exact waits to the next higher and next lower price within 20 s, with hit flags.
WITH {moves}
SELECT symbol, to_timestamp(0) + to_microseconds(t_us) AS "timestamp", price,
       coalesce((higher_us - t_us) / 1000000.0, 20.0)::DOUBLE AS higher_wait,
       coalesce((lower_us - t_us) / 1000000.0, 20.0)::DOUBLE AS lower_wait,
       higher_us IS NOT NULL AS higher_found, lower_us IS NOT NULL AS lower_found
FROM hits
