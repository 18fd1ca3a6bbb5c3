-- Cells with apartments or a station, plus ticket-only cells with at least 50 tickets.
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
), srcrows AS (
  SELECT 'enforcement' AS source, CAST(event_id AS VARCHAR) AS id, region_code, lat, lng, grid_code FROM t
  UNION ALL
  SELECT 'apartment', kapt_code, region_code, lat, lng, NULL FROM apartment_complexes WHERE region_code IS NOT NULL
  UNION ALL
  SELECT 'station', CAST(station_code AS VARCHAR), region_code, lat, lng, NULL FROM air_stations
),
pos AS (SELECT DISTINCT region_code, lat, lng FROM srcrows WHERE grid_code IS NULL AND lat IS NOT NULL AND lng IS NOT NULL),
near AS (
  SELECT pos.region_code, pos.lat, pos.lng,
    min(struct_pack(d := sqrt((pos.lat - geo.center_lat) * (pos.lat - geo.center_lat)
                              + (pos.lng - geo.center_lng) * (pos.lng - geo.center_lng)), g := geo.grid_code)) AS best
  FROM pos JOIN geo ON geo.region_code = pos.region_code GROUP BY ALL
),
snap AS (
  SELECT s.source, s.id, s.region_code,
    CASE WHEN s.grid_code IS NOT NULL THEN s.grid_code WHEN near.best.d <= 0.03 THEN near.best.g END AS grid_code,
    CASE WHEN s.grid_code IS NULL THEN near.best.d END AS distance
  FROM srcrows s LEFT JOIN near ON near.region_code = s.region_code AND near.lat = s.lat AND near.lng = s.lng
), cnt AS (
  SELECT s.region_code, s.grid_code, count(DISTINCT s.id) AS tickets FROM snap s
  JOIN geo g ON g.region_code = s.region_code AND g.grid_code = s.grid_code
  WHERE s.source = 'enforcement' GROUP BY ALL
),
fixed AS (
  SELECT DISTINCT s.region_code, s.grid_code FROM snap s
  JOIN geo g ON g.region_code = s.region_code AND g.grid_code = s.grid_code
  WHERE s.source IN ('apartment', 'station')
),
kept AS (
  SELECT g.region_code, g.grid_code,
    CASE WHEN f.grid_code IS NOT NULL THEN 'apartment_or_air' ELSE 'enforcement' END AS reason,
    coalesce(c.tickets, 0) AS tickets
  FROM geo g
  LEFT JOIN fixed f ON f.region_code = g.region_code AND f.grid_code = g.grid_code
  LEFT JOIN cnt c ON c.region_code = g.region_code AND c.grid_code = g.grid_code
  WHERE f.grid_code IS NOT NULL OR coalesce(c.tickets, 0) >= 50
)
SELECT region_code, grid_code, reason, tickets FROM kept
