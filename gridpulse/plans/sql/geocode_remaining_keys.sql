-- Lookup keys of tickets lacking coordinates that the cache does not hold yet.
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
keys AS (
  SELECT DISTINCT t.region_code, d.display_name || ' ' || regexp_replace(regexp_replace(t.raw_place_text, '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g') AS query
  FROM t JOIN disp d USING (region_code)
  WHERE (t.lat IS NULL OR t.lng IS NULL) AND t.raw_place_text IS NOT NULL
)
SELECT region_code, query FROM keys
WHERE NOT EXISTS (SELECT 1 FROM cache c WHERE c.region_code = keys.region_code AND c.query = keys.query)
