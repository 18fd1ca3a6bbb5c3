-- Station name, kind and year read from each report file name.
WITH f AS (SELECT DISTINCT source_file FROM air_readings)
SELECT source_file,
       trim(regexp_extract(source_file, '^([^(_]*)', 1)) AS station_name,
       CASE WHEN contains(source_file, '도로변') OR contains(source_file, '_road_')
            THEN 'road' ELSE 'background' END AS station_kind,
       CAST(nullif(regexp_extract(source_file, '(^|[^0-9])([0-9]{4})([^0-9]|$)', 2), '') AS INTEGER) AS year
FROM f
