-- Payload fields, decoded prices and times, and the first failing reason.
p AS (
  SELECT msg_offset, value, received_at,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                   AND regexp_matches(value, '\}\s*$') THEN value END AS obj
  FROM tick_payloads),
f AS (
  SELECT *,
         json_type(obj, '$.symbol') AS symbol_type, obj ->> '$.symbol' AS symbol_text,
         json_type(obj, '$.price') AS price_type, obj ->> '$.price' AS price_text,
         json_type(obj, '$.event_time') AS et_type, obj ->> '$.event_time' AS et_text,
         json_type(obj, '$.timestamp') AS ts_type, obj ->> '$.timestamp' AS ts_text
  FROM p),
g AS (
  SELECT *,
         CASE WHEN symbol_type = 'VARCHAR' THEN symbol_text END AS symbol,
         CASE WHEN price_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(price_text AS DOUBLE)
              WHEN price_type = 'VARCHAR'
                   AND regexp_full_match(price_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(price_text AS DOUBLE) END AS raw_price,
         CASE WHEN et_type IS NOT NULL AND et_type <> 'NULL' THEN 'event_time'
              WHEN ts_type IS NOT NULL AND ts_type <> 'NULL' THEN 'timestamp' END AS own_source,
         CASE WHEN et_type IS NOT NULL AND et_type <> 'NULL' THEN (CASE WHEN et_type = 'VARCHAR' THEN et_text END)
              WHEN ts_type = 'VARCHAR' THEN ts_text END AS time_text
  FROM f),
h AS (
  SELECT *,
         CASE WHEN isfinite(raw_price) THEN raw_price END AS price,
         CASE WHEN regexp_full_match(time_text,
                '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.(\d{1,6}))?(Z|[+-]\d{2}:?\d{2})?')
              THEN try_strptime(
                regexp_extract(time_text, '^(\d{4}-\d{2}-\d{2})', 1) || ' '
                || regexp_extract(time_text, '[T ](\d{2}:\d{2}:\d{2})', 1) || '.'
                || rpad(regexp_extract(time_text, ':\d{2}\.(\d{1,6})', 1), 6, '0')
                || CASE WHEN regexp_extract(time_text, '([+-]\d{2}:?\d{2})$', 1) = '' THEN '+00:00'
                        ELSE regexp_extract(time_text, '([+-]\d{2}:?\d{2})$', 1) END,
                '%Y-%m-%d %H:%M:%S.%f%z') END AS own_time
  FROM g),
classified AS (
  SELECT msg_offset, value, symbol, price,
         CASE WHEN own_source IS NOT NULL THEN own_time ELSE received_at END AS event_time,
         coalesce(own_source, 'received_at') AS time_source,
         own_source, own_time, symbol_type, price_type,
         CASE WHEN obj IS NULL THEN 'malformed_json'
              WHEN symbol_type IS NULL OR price_type IS NULL THEN 'missing_field'
              WHEN symbol IS NULL OR regexp_full_match(symbol, '\s*') THEN 'bad_symbol'
              WHEN price IS NULL THEN 'bad_price'
              WHEN (CASE WHEN own_source IS NOT NULL THEN own_time ELSE received_at END) IS NULL THEN 'bad_time'
         END AS reason
  FROM h)
