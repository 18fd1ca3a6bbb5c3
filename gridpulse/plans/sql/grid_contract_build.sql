-- Every cell of the lattice with centre, bounds, area and a per-region id.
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
)
SELECT region_code, grid_code,
  row_number() OVER (PARTITION BY region_code ORDER BY grid_code) AS grid_id,
  center_lat, center_lng, min_lat, min_lng, max_lat, max_lng, 0.01 AS area_km2, 0.01 AS effective_area_km2
FROM geo
