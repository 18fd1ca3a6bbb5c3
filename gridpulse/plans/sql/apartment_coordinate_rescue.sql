-- Own coordinates of each regional complex, else those found by road address, lot address or name.
WITH spelling(written, correct) AS (VALUES ('성남분당구', '성남시 분당구'), ('부천원미구', '부천시 원미구'), ('부천소사구', '부천시 소사구'),
  ('부천오정구', '부천시 오정구'), ('안양동안구', '안양시 동안구'), ('안양만안구', '안양시 만안구')),
texts AS (
  SELECT kapt_code, region_code, lat, lng, trim(split_part(road_address, ',', 1)) AS road,
    trim(regexp_replace(regexp_replace(trim(split_part(jibun_address, ',', 1)), '^(.*?\s[0-9]+(-[0-9]+)?).*$', '\1'), '-+$', '')) AS lot,
    CASE region_code WHEN 'pangyo' THEN '성남' WHEN 'bucheon' THEN '부천' ELSE '안양' END || ' ' || trim(complex_name) AS name
  FROM apartment_complexes WHERE region_code IS NOT NULL),
asked AS (
  SELECT kapt_code, 1 AS n, 'road' AS found_by, 'address' AS mode, coalesce(replace(road, s.written, s.correct), road) AS query FROM texts LEFT JOIN spelling s ON contains(road, s.written)
  UNION ALL SELECT kapt_code, 2, 'lot', 'address', coalesce(replace(lot, s.written, s.correct), lot) FROM texts LEFT JOIN spelling s ON contains(lot, s.written)
  UNION ALL SELECT kapt_code, 3, 'name', 'keyword', name FROM texts),
hits AS (
  SELECT kapt_code, found_by, r.lat, r.lng FROM asked JOIN address_register r USING (mode, query) WHERE query <> ''
  QUALIFY row_number() OVER (PARTITION BY kapt_code ORDER BY n, address_id) = 1)
SELECT t.kapt_code, t.region_code,
  CASE WHEN t.lat IS NOT NULL AND t.lng IS NOT NULL THEN t.lat ELSE h.lat END AS lat,
  CASE WHEN t.lat IS NOT NULL AND t.lng IS NOT NULL THEN t.lng ELSE h.lng END AS lng,
  CASE WHEN t.lat IS NOT NULL AND t.lng IS NOT NULL THEN 'given' ELSE h.found_by END AS found_by
FROM texts t LEFT JOIN hits h USING (kapt_code)
