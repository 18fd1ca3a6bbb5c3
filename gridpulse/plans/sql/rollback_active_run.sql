-- Pointer table after rolling pangyo 2025 back to its previous run at 2026-05-01.
SELECT region_code, analysis_year,
  CASE WHEN region_code = 'pangyo' AND analysis_year = 2025 THEN previous_run_id ELSE active_run_id END AS active_run_id,
  CASE WHEN region_code = 'pangyo' AND analysis_year = 2025 THEN active_run_id ELSE previous_run_id END AS previous_run_id,
  CASE WHEN region_code = 'pangyo' AND analysis_year = 2025 THEN TIMESTAMP '2026-05-01 00:00:00' ELSE activated_at END AS activated_at
FROM active_versions
