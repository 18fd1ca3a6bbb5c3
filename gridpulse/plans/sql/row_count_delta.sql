-- Relative change of 2025 input row counts per region against the active run's recorded counts.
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
cur AS (
  SELECT region_code, 2025 AS analysis_year, 'grids' AS table_name, count(*) AS current
  FROM (SELECT DISTINCT region_code, grid_code FROM grid_polygons) GROUP BY ALL
  UNION ALL SELECT region_code, 2025, 'apartments', count(*) FROM apartment_complexes WHERE region_code IS NOT NULL GROUP BY ALL
  UNION ALL SELECT region_code, 2025, 'enforcement', count(*) FROM t WHERE year(enforced_at) = 2025 GROUP BY ALL
  UNION ALL SELECT region_code, 2025, 'air_quality', count(*) FROM ac GROUP BY ALL
),
runs AS (
  SELECT DISTINCT a.region_code, a.analysis_year, r.quality_report
  FROM active_versions a JOIN pipeline_runs r ON r.pipeline_run_id = a.active_run_id
),
prev AS (
  SELECT region_code, analysis_year, table_name,
    CAST(json_extract(quality_report, '$.table_rows."' || table_name || '"') AS BIGINT) AS previous
  FROM (SELECT *, unnest(json_keys(quality_report, '$.table_rows')) AS table_name FROM runs)
)
SELECT c.region_code, c.analysis_year, c.table_name, p.previous, c.current,
  (c.current - p.previous) / p.previous AS delta, abs((c.current - p.previous) / p.previous) > 0.05 AS over_limit
FROM cur c JOIN prev p ON p.region_code = c.region_code AND p.analysis_year = c.analysis_year AND p.table_name = c.table_name
WHERE p.previous > 0
