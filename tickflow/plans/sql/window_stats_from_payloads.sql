-- Window statistics over the accepted payloads.
WITH {payloads},
lengths(label, len_us) AS (VALUES
  ('30s', 30000000), ('1m', 60000000), ('5m', 300000000),
  ('15m', 900000000), ('30m', 1800000000), ('1h', 3600000000)),
t AS (SELECT symbol, price, epoch_us(event_time) AS t_us FROM classified WHERE reason IS NULL)
SELECT symbol, label AS "window", to_timestamp(0) + to_microseconds((t_us // len_us + 1) * len_us) AS "timestamp",
       avg(price) AS avg_price, stddev_samp(price) AS std_price
FROM t CROSS JOIN lengths
GROUP BY symbol, label, (t_us // len_us + 1) * len_us
