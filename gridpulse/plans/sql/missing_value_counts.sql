-- Null count per column of the raw source tables.
WITH c AS (
  SELECT 'enforcement_events' AS table_name, 'event_id' AS column_name, count(*) AS row_count, count(*) - count(event_id) AS nulls FROM enforcement_events
  UNION ALL SELECT 'enforcement_events' AS table_name, 'region_code' AS column_name, count(*) AS row_count, count(*) - count(region_code) AS nulls FROM enforcement_events
  UNION ALL SELECT 'enforcement_events' AS table_name, 'enforced_text' AS column_name, count(*) AS row_count, count(*) - count(enforced_text) AS nulls FROM enforcement_events
  UNION ALL SELECT 'enforcement_events' AS table_name, 'dong' AS column_name, count(*) AS row_count, count(*) - count(dong) AS nulls FROM enforcement_events
  UNION ALL SELECT 'enforcement_events' AS table_name, 'place_text' AS column_name, count(*) AS row_count, count(*) - count(place_text) AS nulls FROM enforcement_events
  UNION ALL SELECT 'enforcement_events' AS table_name, 'enforcement_type' AS column_name, count(*) AS row_count, count(*) - count(enforcement_type) AS nulls FROM enforcement_events
  UNION ALL SELECT 'enforcement_events' AS table_name, 'lat' AS column_name, count(*) AS row_count, count(*) - count(lat) AS nulls FROM enforcement_events
  UNION ALL SELECT 'enforcement_events' AS table_name, 'lng' AS column_name, count(*) AS row_count, count(*) - count(lng) AS nulls FROM enforcement_events
  UNION ALL SELECT 'enforcement_events' AS table_name, 'grid_code' AS column_name, count(*) AS row_count, count(*) - count(grid_code) AS nulls FROM enforcement_events
  UNION ALL SELECT 'enforcement_events' AS table_name, 'loaded_at' AS column_name, count(*) AS row_count, count(*) - count(loaded_at) AS nulls FROM enforcement_events
  UNION ALL SELECT 'apartment_complexes' AS table_name, 'kapt_code' AS column_name, count(*) AS row_count, count(*) - count(kapt_code) AS nulls FROM apartment_complexes
  UNION ALL SELECT 'apartment_complexes' AS table_name, 'region_code' AS column_name, count(*) AS row_count, count(*) - count(region_code) AS nulls FROM apartment_complexes
  UNION ALL SELECT 'apartment_complexes' AS table_name, 'complex_name' AS column_name, count(*) AS row_count, count(*) - count(complex_name) AS nulls FROM apartment_complexes
  UNION ALL SELECT 'apartment_complexes' AS table_name, 'sigungu' AS column_name, count(*) AS row_count, count(*) - count(sigungu) AS nulls FROM apartment_complexes
  UNION ALL SELECT 'apartment_complexes' AS table_name, 'dong' AS column_name, count(*) AS row_count, count(*) - count(dong) AS nulls FROM apartment_complexes
  UNION ALL SELECT 'apartment_complexes' AS table_name, 'jibun_address' AS column_name, count(*) AS row_count, count(*) - count(jibun_address) AS nulls FROM apartment_complexes
  UNION ALL SELECT 'apartment_complexes' AS table_name, 'road_address' AS column_name, count(*) AS row_count, count(*) - count(road_address) AS nulls FROM apartment_complexes
  UNION ALL SELECT 'apartment_complexes' AS table_name, 'total_parking' AS column_name, count(*) AS row_count, count(*) - count(total_parking) AS nulls FROM apartment_complexes
  UNION ALL SELECT 'apartment_complexes' AS table_name, 'open_above' AS column_name, count(*) AS row_count, count(*) - count(open_above) AS nulls FROM apartment_complexes
  UNION ALL SELECT 'apartment_complexes' AS table_name, 'open_below' AS column_name, count(*) AS row_count, count(*) - count(open_below) AS nulls FROM apartment_complexes
  UNION ALL SELECT 'apartment_complexes' AS table_name, 'lat' AS column_name, count(*) AS row_count, count(*) - count(lat) AS nulls FROM apartment_complexes
  UNION ALL SELECT 'apartment_complexes' AS table_name, 'lng' AS column_name, count(*) AS row_count, count(*) - count(lng) AS nulls FROM apartment_complexes
  UNION ALL SELECT 'air_readings' AS table_name, 'station_code' AS column_name, count(*) AS row_count, count(*) - count(station_code) AS nulls FROM air_readings
  UNION ALL SELECT 'air_readings' AS table_name, 'source_file' AS column_name, count(*) AS row_count, count(*) - count(source_file) AS nulls FROM air_readings
  UNION ALL SELECT 'air_readings' AS table_name, 'measured_text' AS column_name, count(*) AS row_count, count(*) - count(measured_text) AS nulls FROM air_readings
  UNION ALL SELECT 'air_readings' AS table_name, 'pm10' AS column_name, count(*) AS row_count, count(*) - count(pm10) AS nulls FROM air_readings
  UNION ALL SELECT 'air_readings' AS table_name, 'pm25' AS column_name, count(*) AS row_count, count(*) - count(pm25) AS nulls FROM air_readings
  UNION ALL SELECT 'air_readings' AS table_name, 'o3' AS column_name, count(*) AS row_count, count(*) - count(o3) AS nulls FROM air_readings
  UNION ALL SELECT 'air_readings' AS table_name, 'no2' AS column_name, count(*) AS row_count, count(*) - count(no2) AS nulls FROM air_readings
  UNION ALL SELECT 'air_readings' AS table_name, 'co' AS column_name, count(*) AS row_count, count(*) - count(co) AS nulls FROM air_readings
  UNION ALL SELECT 'air_readings' AS table_name, 'so2' AS column_name, count(*) AS row_count, count(*) - count(so2) AS nulls FROM air_readings
  UNION ALL SELECT 'air_stations' AS table_name, 'station_code' AS column_name, count(*) AS row_count, count(*) - count(station_code) AS nulls FROM air_stations
  UNION ALL SELECT 'air_stations' AS table_name, 'station_name' AS column_name, count(*) AS row_count, count(*) - count(station_name) AS nulls FROM air_stations
  UNION ALL SELECT 'air_stations' AS table_name, 'region_code' AS column_name, count(*) AS row_count, count(*) - count(region_code) AS nulls FROM air_stations
  UNION ALL SELECT 'air_stations' AS table_name, 'station_kind' AS column_name, count(*) AS row_count, count(*) - count(station_kind) AS nulls FROM air_stations
  UNION ALL SELECT 'air_stations' AS table_name, 'lat' AS column_name, count(*) AS row_count, count(*) - count(lat) AS nulls FROM air_stations
  UNION ALL SELECT 'air_stations' AS table_name, 'lng' AS column_name, count(*) AS row_count, count(*) - count(lng) AS nulls FROM air_stations
)
SELECT table_name, column_name, row_count, nulls, CASE WHEN row_count > 0 THEN 100.0 * nulls / row_count END AS null_pct FROM c
