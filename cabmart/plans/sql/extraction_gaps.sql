WITH p AS (
  SELECT page_id, source_name, after_timestamp AS ts, after_trip_id AS id, body,
         CASE WHEN NOT json_valid(body) THEN false WHEN json_type(body) <> 'ARRAY' THEN false
              ELSE len(list_filter(json_extract(body, '$[*]'), lambda r: json_type(r) <> 'OBJECT')) = 0 END AS sound
  FROM api_pages WHERE source_name IN (SELECT source_name FROM extract_sources)
),
k AS (
  SELECT page_id, source_name, r->>'trip_start_timestamp' AS ts, r->>'trip_id' AS id
  FROM (SELECT page_id, source_name, UNNEST(json_extract(body, '$[*]')) AS r FROM p WHERE sound)
),
needed AS (
  SELECT s.source_name, c.last_timestamp AS ts, c.last_trip_id AS id FROM extract_sources s LEFT JOIN extract_cursors c USING (source_name)
  UNION
  SELECT source_name, ts, id FROM (
    SELECT * FROM k WHERE ts IS NOT NULL AND id IS NOT NULL QUALIFY ROW_NUMBER() OVER (PARTITION BY page_id ORDER BY ts DESC, id DESC) = 1)
),
f AS (SELECT source_name, ts, id, bool_or(sound) AS sound FROM p GROUP BY source_name, ts, id)
SELECT source_name, ts AS after_timestamp, id AS after_trip_id, 'damaged' AS reason FROM f WHERE NOT sound
UNION ALL
SELECT source_name, ts, id, 'missing' FROM needed n
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.source_name = n.source_name AND f.ts IS NOT DISTINCT FROM n.ts AND f.id IS NOT DISTINCT FROM n.id)
