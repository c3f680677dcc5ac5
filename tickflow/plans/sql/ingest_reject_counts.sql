-- Rejected payloads per reason, zero for reasons without any.
WITH {payloads},
reasons(reason) AS (VALUES ('malformed_json'), ('missing_field'), ('bad_symbol'), ('bad_price'), ('bad_time'))
SELECT r.reason, count(c.msg_offset) AS payloads
FROM reasons r LEFT JOIN classified c ON c.reason = r.reason
GROUP BY r.reason
