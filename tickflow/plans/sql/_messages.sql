-- Readable messages: JSON objects with a string symbol and a parsable timestamp.
m AS (
  SELECT msg_offset, value AS obj,
         CASE WHEN json_type(value, '$.symbol') = 'VARCHAR' THEN value ->> '$.symbol' END AS symbol,
         CASE WHEN json_type(value, '$.timestamp') = 'VARCHAR' THEN value ->> '$.timestamp' END AS time_text
  FROM {table}
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND regexp_matches(value, '\}\s*$')),
mt AS (
  SELECT *,
         CASE WHEN regexp_full_match(time_text,
                '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.(\d{1,6}))?(Z|[+-]\d{2}:?\d{2})?')
              THEN try_strptime(
                regexp_extract(time_text, '^(\d{4}-\d{2}-\d{2})', 1) || ' '
                || regexp_extract(time_text, '[T ](\d{2}:\d{2}:\d{2})', 1) || '.'
                || rpad(regexp_extract(time_text, ':\d{2}\.(\d{1,6})', 1), 6, '0')
                || CASE WHEN regexp_extract(time_text, '([+-]\d{2}:?\d{2})$', 1) = '' THEN '+00:00'
                        ELSE regexp_extract(time_text, '([+-]\d{2}:?\d{2})$', 1) END,
                '%Y-%m-%d %H:%M:%S.%f%z') END AS ts
  FROM m),
labels(label, short) AS (VALUES
  ('30s', '30s'), ('1m', '1m'), ('5m', '5m'), ('15m', '15m'), ('30m', '30m'), ('1h', '1h'),
  ('30 seconds', '30s'), ('1 minute', '1m'), ('5 minutes', '5m'), ('15 minutes', '15m'),
  ('30 minutes', '30m'), ('1 hour', '1h')),
items AS (
  SELECT msg_offset, symbol, ts,
         CASE json_type(obj, '$.{body}')
           WHEN 'ARRAY' THEN CAST(json_extract(obj, '$.{body}[*]') AS JSON[])
           {object_case} END AS arr
  FROM mt WHERE symbol IS NOT NULL AND ts IS NOT NULL),
entries AS (
  SELECT msg_offset, symbol, ts, e, entry
  FROM (SELECT msg_offset, symbol, ts, unnest(arr) AS e, generate_subscripts(arr, 1) - 1 AS entry FROM items)),
flat AS (
  SELECT e1.msg_offset, e1.entry, e1.symbol, e1.ts AS "timestamp", l.short AS "window",
         CASE WHEN json_type(e1.e, '$.avg_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (e1.e ->> '$.avg_price')::DOUBLE END AS avg_price,
         CASE WHEN json_type(e1.e, '$.std_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (e1.e ->> '$.std_price')::DOUBLE END AS std_price,
         CASE WHEN json_type(e1.e, '$.zscore_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (e1.e ->> '$.zscore_price')::DOUBLE END AS zscore_price
  FROM entries e1
  JOIN labels l ON json_type(e1.e) = 'OBJECT' AND json_type(e1.e, '$.window') = 'VARCHAR'
               AND l.label = e1.e ->> '$.window')
