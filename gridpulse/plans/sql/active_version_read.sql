-- Published runs of each region and year through the active pointer.
SELECT a.region_code, a.analysis_year, a.active_run_id, a.previous_run_id, a.activated_at, r.status, r.input_version,
  CAST(json_extract(r.quality_report, '$.risk_rows') AS BIGINT) AS risk_rows
FROM active_versions a JOIN pipeline_runs r ON r.pipeline_run_id = a.active_run_id
