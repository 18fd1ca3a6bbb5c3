-- Repeated natural keys per raw table: harmless copies against conflicting rows.
WITH e AS (SELECT event_id AS k, count(*) AS n, count(DISTINCT enforcement_events) AS v FROM enforcement_events GROUP BY ALL),
a AS (SELECT kapt_code AS k, count(*) AS n, count(DISTINCT apartment_complexes) AS v FROM apartment_complexes GROUP BY ALL),
g AS (SELECT region_code, grid_code, count(*) AS n, count(DISTINCT grid_polygons) AS v FROM grid_polygons GROUP BY ALL),
r AS (SELECT station_code, measured_text, count(*) AS n, count(DISTINCT air_readings) AS v FROM air_readings GROUP BY ALL),
c AS (SELECT region_code, query, count(*) AS n, count(DISTINCT geocode_cache) AS v FROM geocode_cache GROUP BY ALL)
SELECT 'enforcement_events' AS table_name, sum(n)::BIGINT AS row_count, count(*) FILTER (WHERE n > 1) AS duplicate_keys,
  (sum(n) - count(*))::BIGINT AS extra_rows, count(*) FILTER (WHERE v > 1) AS conflicting_keys FROM e
UNION ALL SELECT 'apartment_complexes', sum(n)::BIGINT, count(*) FILTER (WHERE n > 1), (sum(n) - count(*))::BIGINT, count(*) FILTER (WHERE v > 1) FROM a
UNION ALL SELECT 'grid_polygons', sum(n)::BIGINT, count(*) FILTER (WHERE n > 1), (sum(n) - count(*))::BIGINT, count(*) FILTER (WHERE v > 1) FROM g
UNION ALL SELECT 'air_readings', sum(n)::BIGINT, count(*) FILTER (WHERE n > 1), (sum(n) - count(*))::BIGINT, count(*) FILTER (WHERE v > 1) FROM r
UNION ALL SELECT 'geocode_cache', sum(n)::BIGINT, count(*) FILTER (WHERE n > 1), (sum(n) - count(*))::BIGINT, count(*) FILTER (WHERE v > 1) FROM c
