-- Regional lookup cache after resolving every uncached ticket place (run time 2026-05-01).
WITH tk AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY loaded_at) AS rn FROM enforcement_events
  ) WHERE rn = 1
),
t AS (
  SELECT event_id, region_code, lat, lng, grid_code, enforcement_type, loaded_at,
    CASE WHEN regexp_matches(enforced_text, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(enforced_text, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_matches(enforced_text, '^\d{4}\.\d{2}\.\d{2} \d{2}:\d{2}$') THEN try_strptime(enforced_text, '%Y.%m.%d %H:%M')
         WHEN regexp_matches(enforced_text, '^\d{8} \d{4}$') THEN try_strptime(enforced_text, '%Y%m%d %H%M')
    END AS enforced_at,
    nullif(trim(regexp_replace(place_text, '\s+', ' ', 'g')), NULL) AS place_text,
    place_text AS raw_place_text
  FROM tk
), disp AS (SELECT * FROM (VALUES ('pangyo', '성남시 분당구'), ('bucheon', '부천시'), ('pyeongchon', '안양시 동안구')) v(region_code, display_name)),
cache AS (
  SELECT region_code, q AS query, arg_max(struct_pack(lat := lat, lng := lng, resolved := resolved, cached_at := cached_at), cached_at) AS e
  FROM (SELECT *, regexp_replace(regexp_replace(query, '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g') AS q FROM geocode_cache) GROUP BY region_code, q
),
tkeys AS (
  SELECT DISTINCT t.region_code, regexp_replace(regexp_replace(t.raw_place_text, '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g') AS place_text,
         d.display_name || ' ' || regexp_replace(regexp_replace(t.raw_place_text, '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g') AS query
  FROM t JOIN disp d USING (region_code)
  WHERE (t.lat IS NULL OR t.lng IS NULL) AND t.raw_place_text IS NOT NULL
),
pl AS (SELECT DISTINCT region_code, place_text FROM tkeys WHERE place_text IS NOT NULL),
v AS (SELECT region_code, place_text, nullif(regexp_replace(regexp_replace(place_text, '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g'), '') AS v1 FROM pl),
v2 AS (SELECT *, nullif(regexp_replace(regexp_replace(regexp_replace(v1, '\([^)]*\)', '', 'g'), '(?:(?:^|\s+)(?:앞|인근|건너편|부근|옆|사거리|입구|맞은편))+\s*$', ''), '^\s+|\s+$', '', 'g'), '') AS v2 FROM v),
v3 AS (SELECT *, CASE WHEN v2 IS NULL THEN NULL ELSE coalesce(CASE WHEN nullif(regexp_extract(substr(v2, length(regexp_extract(v2, '^([가-힣0-9]+(?:로|길|번길))', 1)) + 1), '^\s*([0-9]+(?:-[0-9]+)?)', 1), '') IS NOT NULL THEN nullif(regexp_extract(v2, '^([가-힣0-9]+(?:로|길|번길))', 1), '') || ' ' || nullif(regexp_extract(substr(v2, length(regexp_extract(v2, '^([가-힣0-9]+(?:로|길|번길))', 1)) + 1), '^\s*([0-9]+(?:-[0-9]+)?)', 1), '') ELSE nullif(regexp_extract(v2, '^([가-힣0-9]+(?:로|길|번길))', 1), '') END, nullif(regexp_extract(v2, '([0-9]+-[0-9]+)', 1), ''), nullif(string_split_regex(regexp_replace(v2, '^\s+|\s+$', '', 'g'), '\s+')[1], '')) END AS v3,
        CASE WHEN length(string_split_regex(regexp_replace(v2, '^\s+|\s+$', '', 'g'), '\s+')[1]) >= 2 THEN string_split_regex(regexp_replace(v2, '^\s+|\s+$', '', 'g'), '\s+')[1] END AS v4
       FROM v2),
cand AS (
  SELECT region_code, place_text, 1 AS tier, 'keyword' AS mode, v1 AS q FROM v3
  UNION ALL SELECT region_code, place_text, 2, 'address', v2 FROM v3
  UNION ALL SELECT region_code, place_text, 3, 'address', v3 FROM v3
  UNION ALL SELECT region_code, place_text, 4, 'keyword', v4 FROM v3
),
lk AS (SELECT region_code, mode, query, min(struct_pack(id := place_id, lat := lat, lng := lng)) AS hit FROM place_gazetteer GROUP BY ALL),
hits AS (
  SELECT c.region_code, c.place_text, min(struct_pack(tier := c.tier, id := lk.hit.id, lat := lk.hit.lat, lng := lk.hit.lng)) AS b
  FROM cand c JOIN lk ON lk.region_code = c.region_code AND lk.mode = c.mode AND lk.query = c.q
  WHERE NOT regexp_matches(c.place_text, '^[0-9\s-]*$')
  GROUP BY ALL
),
fb AS (
  SELECT pl.region_code, pl.place_text, hits.b.tier AS tier, hits.b.lat AS lat, hits.b.lng AS lng
  FROM pl LEFT JOIN hits USING (region_code, place_text)
),
fresh AS (
  SELECT DISTINCT k.region_code, k.query, fb.lat, fb.lng, fb.tier IS NOT NULL AS resolved,
         TIMESTAMP '2026-05-01 00:00:00' AS cached_at
  FROM tkeys k JOIN fb USING (region_code, place_text)
  WHERE NOT EXISTS (SELECT 1 FROM cache c WHERE c.region_code = k.region_code AND c.query = k.query)
)
SELECT region_code, query, e.lat AS lat, e.lng AS lng, e.resolved AS resolved, e.cached_at AS cached_at FROM cache
UNION ALL
SELECT region_code, query, lat, lng, resolved, cached_at FROM fresh
