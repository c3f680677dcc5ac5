-- Paths and types found in the messages of each topic.
WITH RECURSIVE landed AS (
  SELECT 'tick_payloads' AS topic, msg_offset, value FROM tick_payloads
  UNION ALL SELECT 'stat_messages', msg_offset, value FROM stat_messages
  UNION ALL SELECT 'zscore_messages', msg_offset, value FROM zscore_messages),
parsed AS (
  SELECT topic, msg_offset,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                   AND regexp_matches(value, '\}\s*$') THEN value::JSON END AS obj
  FROM landed),
walk AS (
  SELECT topic, msg_offset, e.key AS path, e.type AS kind, e.value AS held
  FROM (SELECT * FROM parsed WHERE obj IS NOT NULL) p, json_each(p.obj) e
  UNION ALL
  SELECT topic, msg_offset, CASE w.kind WHEN 'ARRAY' THEN w.path || '[]' ELSE w.path || '.' || e.key END, e.type, e.value
  FROM (SELECT * FROM walk WHERE kind IN ('ARRAY', 'OBJECT')) w, json_each(w.held) e),
typed AS (
  SELECT topic, msg_offset, path,
         CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                   WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS type
  FROM walk
  UNION ALL SELECT topic, msg_offset, '', 'unreadable' FROM parsed WHERE obj IS NULL)
SELECT topic, path, type, count(DISTINCT msg_offset) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM typed GROUP BY topic, path, type
