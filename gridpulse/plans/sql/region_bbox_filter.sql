-- Tickets inside their region's lattice bounds.
WITH cell AS (
  SELECT region_code, grid_code,
    ring[1].lng AS x0, ring[1].lat AS y0,
    CASE WHEN len(ring) > 1 AND ring[1].lng = ring[len(ring)].lng AND ring[1].lat = ring[len(ring)].lat
         THEN list_slice(ring, 1, len(ring) - 1) ELSE ring END AS pts,
    ring
  FROM (SELECT DISTINCT region_code, grid_code, ring FROM grid_polygons)
),
terms AS (
  SELECT region_code, grid_code, x0, y0, ring,
    list_transform(range(1, len(pts) + 1), lambda i: struct_pack(
      c := (pts[i].lng - x0) * (pts[(i % len(pts)) + 1].lat - y0) - (pts[(i % len(pts)) + 1].lng - x0) * (pts[i].lat - y0),
      sx := pts[i].lng - x0 + pts[(i % len(pts)) + 1].lng - x0,
      sy := pts[i].lat - y0 + pts[(i % len(pts)) + 1].lat - y0)) AS tt
  FROM cell
),
geo AS (
  SELECT region_code, grid_code,
    y0 + list_sum(list_transform(tt, lambda e: e.sy * e.c)) / (3.0 * list_sum(list_transform(tt, lambda e: e.c))) AS center_lat,
    x0 + list_sum(list_transform(tt, lambda e: e.sx * e.c)) / (3.0 * list_sum(list_transform(tt, lambda e: e.c))) AS center_lng,
    list_min(list_transform(ring, lambda q: q.lat)) AS min_lat,
    list_min(list_transform(ring, lambda q: q.lng)) AS min_lng,
    list_max(list_transform(ring, lambda q: q.lat)) AS max_lat,
    list_max(list_transform(ring, lambda q: q.lng)) AS max_lng,
    abs(list_sum(list_transform(tt, lambda e: e.c)) / 2.0) AS ring_area
  FROM terms
), tk AS (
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
),
b AS (SELECT region_code, min(min_lat) a, max(max_lat) b, min(min_lng) c, max(max_lng) d FROM geo GROUP BY ALL)
SELECT event_id, t.region_code, lat, lng FROM t JOIN b USING (region_code)
WHERE lat IS NOT NULL AND lng IS NOT NULL AND lat BETWEEN b.a AND b.b AND lng BETWEEN b.c AND b.d
