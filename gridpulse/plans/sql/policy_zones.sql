-- Red and Green policy cells from demand pressure and idle supply (thresholds 0.5 and 50).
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
), acm AS (
  SELECT station_code, analysis_month, hour_of_day, avg(no2) AS no2, avg(co) AS co
  FROM p WHERE analysis_year = 2025 GROUP BY ALL
),
acs AS (SELECT acm.*, st.region_code, st.lat, st.lng FROM acm LEFT JOIN air_stations st USING (station_code)),
ac AS (
  SELECT station_code, region_code, lat, lng, analysis_month, hour_of_day,
    coalesce(no2, avg(no2) OVER (PARTITION BY region_code, analysis_month, hour_of_day),
                  avg(no2) OVER (PARTITION BY region_code, analysis_month)) AS no2,
    coalesce(co, avg(co) OVER (PARTITION BY region_code, analysis_month, hour_of_day),
                 avg(co) OVER (PARTITION BY region_code, analysis_month)) AS co
  FROM acs
),
kgeo0 AS (SELECT g.* FROM geo g JOIN kept k USING (region_code, grid_code)),
nsh AS (
  SELECT g.region_code, g.grid_code, ac.analysis_month, ac.hour_of_day,
    min(struct_pack(d := sqrt((ac.lat - g.center_lat) * (ac.lat - g.center_lat)
                              + (ac.lng - g.center_lng) * (ac.lng - g.center_lng)), s := ac.station_code)) AS best
  FROM kgeo0 g JOIN ac ON ac.region_code = g.region_code
  GROUP BY ALL
),
tmon AS (
  SELECT DISTINCT s.region_code, CAST(month(t.enforced_at) AS INTEGER) AS analysis_month
  FROM snap s JOIN t ON s.source = 'enforcement' AND s.id = CAST(t.event_id AS VARCHAR)
  WHERE s.grid_code IS NOT NULL AND year(t.enforced_at) = 2025
),
months AS (SELECT * FROM tmon INTERSECT SELECT DISTINCT region_code, analysis_month FROM ac),
dem AS (
  SELECT s.region_code, CAST(month(t.enforced_at) AS INTEGER) AS analysis_month, s.grid_code, count(DISTINCT t.event_id) AS n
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
  SELECT k.region_code, k.grid_code, m.analysis_month,
    CAST(coalesce(dem.n, 0) AS DOUBLE) AS demand, CAST(coalesce(sup.oc, 0) AS DOUBLE) AS supply
  FROM kept k JOIN months m ON m.region_code = k.region_code
  LEFT JOIN dem ON dem.region_code = k.region_code AND dem.grid_code = k.grid_code AND dem.analysis_month = m.analysis_month
  LEFT JOIN sup ON sup.region_code = k.region_code AND sup.grid_code = k.grid_code
),
bnorm AS (
  SELECT *,
    CASE WHEN max(demand) OVER w = min(demand) OVER w THEN 0.0
         ELSE (demand - min(demand) OVER w) / (max(demand) OVER w - min(demand) OVER w) END AS demand_pressure,
    1.0 - CASE WHEN max(supply) OVER w = min(supply) OVER w THEN 0.0
         ELSE (supply - min(supply) OVER w) / (max(supply) OVER w - min(supply) OVER w) END AS supply_shortage
  FROM base WINDOW w AS (PARTITION BY region_code, analysis_month)
),
kgeo AS (SELECT g.* FROM geo g JOIN kept k USING (region_code, grid_code)),
env0 AS (
  SELECT b.region_code, b.grid_code, b.analysis_month, h.hour_of_day, b.demand_pressure, b.supply_shortage,
         nsh.best.s AS station_code
  FROM bnorm b CROSS JOIN (SELECT CAST(range AS INTEGER) AS hour_of_day FROM range(24)) h
  LEFT JOIN nsh ON nsh.region_code = b.region_code AND nsh.grid_code = b.grid_code
       AND nsh.analysis_month = b.analysis_month AND nsh.hour_of_day = h.hour_of_day
),
env1 AS (
  SELECT env0.*, coalesce(ac.no2, 0.0) AS no2, coalesce(ac.co, 0.0) AS co
  FROM env0 LEFT JOIN ac ON ac.station_code = env0.station_code AND ac.analysis_month = env0.analysis_month
       AND ac.hour_of_day = env0.hour_of_day
),
env AS (
  SELECT *,
    0.5 * CASE WHEN max(no2) OVER w = min(no2) OVER w THEN 0.0
               ELSE (no2 - min(no2) OVER w) / (max(no2) OVER w - min(no2) OVER w) END
  + 0.5 * CASE WHEN max(co) OVER w = min(co) OVER w THEN 0.0
               ELSE (co - min(co) OVER w) / (max(co) OVER w - min(co) OVER w) END AS env_sensitivity,
    [0.15, 0.10, 0.08, 0.06, 0.08, 0.18, 0.45, 0.75, 1.0, 0.85, 0.65, 0.58,
     0.55, 0.52, 0.55, 0.65, 0.78, 0.95, 0.90, 0.75, 0.58, 0.42, 0.30, 0.22][hour_of_day + 1] AS traffic_congest
  FROM env1 WINDOW w AS (PARTITION BY region_code, analysis_month)
),
risk AS (
  SELECT region_code || '-2025' AS pipeline_run_id, region_code, grid_code, 2025 AS analysis_year, analysis_month, hour_of_day,
    demand_pressure, supply_shortage, traffic_congest, env_sensitivity,
    100.0 * (0.35 * supply_shortage + 0.25 * demand_pressure + 0.15 * traffic_congest + 0.25 * env_sensitivity) AS risk_score
  FROM env
)
SELECT DISTINCT r.region_code, r.analysis_month, r.grid_code, r.demand_pressure,
  CAST(coalesce(sup.oc, 0) AS BIGINT) AS open_count,
  CASE WHEN r.demand_pressure >= 0.5 AND coalesce(sup.oc, 0) = 0 THEN 'Red'
       WHEN r.demand_pressure >= 0.5 AND coalesce(sup.oc, 0) >= 50 THEN 'Green' END AS zone
FROM risk r LEFT JOIN sup ON sup.region_code = r.region_code AND sup.grid_code = r.grid_code
