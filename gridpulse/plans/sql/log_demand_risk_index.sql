-- Older risk model: log demand, demand-scaled traffic, fixed-ceiling air score per cell and hour.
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
), r AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY station_code, source_file, measured_text
      ORDER BY (pm10 IS NOT NULL)::INT + (pm25 IS NOT NULL)::INT + (o3 IS NOT NULL)::INT
             + (no2 IS NOT NULL)::INT + (co IS NOT NULL)::INT + (so2 IS NOT NULL)::INT DESC,
               pm10 DESC NULLS LAST, pm25 DESC NULLS LAST, o3 DESC NULLS LAST, no2 DESC NULLS LAST,
               co DESC NULLS LAST, so2 DESC NULLS LAST) AS rn
    FROM air_readings) WHERE rn = 1
),
lbl AS (
  SELECT r.*,
    CASE WHEN regexp_matches(measured_text, '^\d{4}-\d{2}-\d{2} \d{2}:00$')
           THEN try_strptime(substr(measured_text, 1, 10), '%Y-%m-%d')
         WHEN regexp_matches(measured_text, '^\d{2}-\d{2}-\d{2}$')
           THEN try_strptime(regexp_extract(source_file, '(^|[^0-9])([0-9]{4})([^0-9]|$)', 2)
                             || '-' || substr(measured_text, 1, 5), '%Y-%m-%d')
    END AS day,
    CASE WHEN regexp_matches(measured_text, '^\d{4}-\d{2}-\d{2} \d{2}:00$') THEN CAST(substr(measured_text, 12, 2) AS INTEGER)
         WHEN regexp_matches(measured_text, '^\d{2}-\d{2}-\d{2}$') THEN CAST(substr(measured_text, 7, 2) AS INTEGER)
    END AS hh
  FROM r
),
p AS (
  SELECT lbl.* EXCLUDE (day, hh), day + to_hours(hh) AS measured_at,
         CAST(year(day + to_hours(hh)) AS INTEGER) AS analysis_year,
         CAST(month(day + to_hours(hh)) AS INTEGER) AS analysis_month,
         CAST(hour(day + to_hours(hh)) AS INTEGER) AS hour_of_day
  FROM lbl WHERE hh BETWEEN 1 AND 24 AND day IS NOT NULL
),
cells AS (
  SELECT DISTINCT s.region_code, s.grid_code FROM snap s
  JOIN geo g ON g.region_code = s.region_code AND g.grid_code = s.grid_code
  WHERE s.source IN ('enforcement', 'apartment')
),
cnt AS (
  SELECT s.region_code, s.grid_code, count(DISTINCT t.event_id) AS n
  FROM snap s JOIN t ON s.source = 'enforcement' AND s.id = CAST(t.event_id AS VARCHAR)
  WHERE s.grid_code IS NOT NULL AND year(t.enforced_at) = 2025 GROUP BY ALL
),
sup AS (
  SELECT s.region_code, s.grid_code,
    sum(CAST(round_even((CASE WHEN regexp_matches(trim(replace(a.total_parking, ',', '')), '^[0-9]+$')
         THEN coalesce(try_cast(trim(replace(a.total_parking, ',', '')) AS INTEGER), 0) ELSE 0 END)
       * CAST(CASE a.region_code WHEN 'bucheon' THEN 0.301 WHEN 'pyeongchon' THEN 0.788 * 105529 / 259171 ELSE 0.301 END AS DOUBLE), 0) AS INTEGER)) AS oc
  FROM snap s JOIN apartment_complexes a ON s.source = 'apartment' AND a.kapt_code = s.id
  WHERE s.grid_code IS NOT NULL GROUP BY ALL
),
base AS (
  SELECT c.region_code, c.grid_code, ln(1 + coalesce(cnt.n, 0)) AS demand, CAST(coalesce(sup.oc, 0) AS DOUBLE) AS supply
  FROM cells c LEFT JOIN cnt USING (region_code, grid_code) LEFT JOIN sup USING (region_code, grid_code)
),
norm AS (
  SELECT region_code, grid_code,
    (demand - min(demand) OVER w) / (max(demand) OVER w - min(demand) OVER w + 0.000001) AS dp,
    1.0 - (supply - min(supply) OVER w) / (max(supply) OVER w - min(supply) OVER w + 0.000001) AS ss
  FROM base WINDOW w AS (PARTITION BY region_code)
),
nst AS (
  SELECT g.region_code, g.grid_code,
    min(struct_pack(d := sqrt((g.center_lat - s.lat) * (g.center_lat - s.lat) + (g.center_lng - s.lng) * (g.center_lng - s.lng)),
                    s := s.station_code)).s AS station_code
  FROM geo g JOIN cells USING (region_code, grid_code) JOIN air_stations s ON s.region_code = g.region_code
  GROUP BY ALL
),
y AS (SELECT p.*, st.region_code FROM p LEFT JOIN air_stations st USING (station_code) WHERE analysis_year = 2025),
sh AS (SELECT station_code, hour_of_day, avg(no2) AS no2, avg(co) AS co FROM y GROUP BY ALL),
rh AS (SELECT region_code, hour_of_day, avg(no2) AS no2, avg(co) AS co FROM y GROUP BY ALL),
rows AS (
  SELECT n.region_code, n.grid_code, h.hour_of_day, n.dp, n.ss,
    CASE WHEN h.hour_of_day <= 5 OR h.hour_of_day >= 22 THEN 0.7 WHEN h.hour_of_day IN (6, 21) THEN 0.8
         WHEN h.hour_of_day BETWEEN 7 AND 9 OR h.hour_of_day BETWEEN 17 AND 20 THEN 1.3 ELSE 1.0 END AS wgt,
    coalesce(sh.no2, rh.no2) AS no2, coalesce(sh.co, rh.co) AS co
  FROM norm n CROSS JOIN (SELECT CAST(range AS INTEGER) AS hour_of_day FROM range(24)) h
  LEFT JOIN nst ON nst.region_code = n.region_code AND nst.grid_code = n.grid_code
  LEFT JOIN sh ON sh.station_code = nst.station_code AND sh.hour_of_day = h.hour_of_day
  LEFT JOIN rh ON rh.region_code = n.region_code AND rh.hour_of_day = h.hour_of_day
),
sc AS (
  SELECT *, least(1.0, dp * wgt / 1.3) AS tc, least(1.0, 0.6 * no2 / 0.075 + 0.4 * co / 1.79) AS es FROM rows
)
SELECT region_code, grid_code, hour_of_day, round_even(dp, 4) AS demand_pressure, round_even(ss, 4) AS supply_shortage,
  round_even(tc, 4) AS traffic_congest, round_even(es, 4) AS env_sensitivity,
  round_even(100.0 * (0.35 * ss + 0.25 * dp + 0.15 * tc + 0.25 * es), 2) AS risk_score
FROM sc
