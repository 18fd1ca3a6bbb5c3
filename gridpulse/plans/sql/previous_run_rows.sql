-- Table row counts recorded for the active run of each region and year.
WITH j AS (
  SELECT DISTINCT a.region_code, a.analysis_year, r.quality_report
  FROM active_versions a JOIN pipeline_runs r ON r.pipeline_run_id = a.active_run_id
),
k AS (SELECT region_code, analysis_year, quality_report, unnest(json_keys(quality_report, '$.table_rows')) AS table_name FROM j)
SELECT region_code, analysis_year, table_name,
  CAST(json_extract(quality_report, '$.table_rows."' || table_name || '"') AS BIGINT) AS row_count
FROM k
