-- Rows of each input table that do not belong to the expected region pangyo.
WITH g AS (
  SELECT 'enforcement_events' AS table_name, 'pangyo' AS expected, count(*) AS row_count,
    count(*) FILTER (WHERE region_code IS NOT NULL AND region_code <> 'pangyo') AS foreign_rows,
    count(*) FILTER (WHERE region_code IS NULL) AS null_rows FROM enforcement_events
  UNION ALL SELECT 'apartment_complexes' AS table_name, 'pangyo' AS expected, count(*) AS row_count,
    count(*) FILTER (WHERE region_code IS NOT NULL AND region_code <> 'pangyo') AS foreign_rows,
    count(*) FILTER (WHERE region_code IS NULL) AS null_rows FROM apartment_complexes
  UNION ALL SELECT 'air_stations' AS table_name, 'pangyo' AS expected, count(*) AS row_count,
    count(*) FILTER (WHERE region_code IS NOT NULL AND region_code <> 'pangyo') AS foreign_rows,
    count(*) FILTER (WHERE region_code IS NULL) AS null_rows FROM air_stations
  UNION ALL SELECT 'grid_polygons' AS table_name, 'pangyo' AS expected, count(*) AS row_count,
    count(*) FILTER (WHERE region_code IS NOT NULL AND region_code <> 'pangyo') AS foreign_rows,
    count(*) FILTER (WHERE region_code IS NULL) AS null_rows FROM grid_polygons
)
SELECT *, row_count > 0 AND foreign_rows = 0 AS passed FROM g
