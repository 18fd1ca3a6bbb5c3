-- Nearest station of the region reporting in each month and hour, per cell.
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
), nsh AS (
  SELECT g.region_code, g.grid_code, ac.analysis_month, ac.hour_of_day,
    min(struct_pack(d := sqrt((ac.lat - g.center_lat) * (ac.lat - g.center_lat)
                              + (ac.lng - g.center_lng) * (ac.lng - g.center_lng)), s := ac.station_code)) AS best
  FROM geo g JOIN ac ON ac.region_code = g.region_code
  GROUP BY ALL
)
SELECT region_code, grid_code, analysis_month, hour_of_day, best.s AS station_code, best.d AS distance FROM nsh
