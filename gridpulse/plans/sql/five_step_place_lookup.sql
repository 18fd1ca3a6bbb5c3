-- The first of five search texts that finds each place of the second ticket system.
WITH places AS (
  SELECT region_code, place_text, count(DISTINCT ticket_no) AS tickets,
    trim(split_part(regexp_replace(regexp_replace(trim(place_text), '^D_[Nn]ame\s*', ''), '\([^)]*\)', '', 'g'), '-', 1)) AS stripped
  FROM office_exports WHERE place_text IS NOT NULL GROUP BY ALL),
cleaned AS (SELECT *, trim(regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(stripped, '주변', ''), '부근', ''), '인근', ''), '일원', ''), '일대', ''), '앞', ''), '뒤', ''), '옆', ''), '건너편', ''), '맞은편', ''), '근처', ''), '정류장', ''), '승강장', ''), 'BRT', ''), '사거리', ''), '삼거리', ''), '교차로', ''), '입구', ''), '출구', ''), '방향', ''), '방면', ''), '\s+', ' ', 'g')) AS cleaned FROM places),
addressed AS (
  SELECT *, coalesce(nullif(regexp_extract(cleaned, '^[가-힣0-9]+(로|길)( ?[0-9]+(번길)?)?'), ''),
                     nullif(regexp_extract(cleaned, '^[가-힣0-9]+(동|읍|면|리) ?[0-9]+'), '')) AS address FROM cleaned),
parts AS (SELECT *, nullif(trim(substr(cleaned, coalesce(length(address), 0) + 1)), '') AS building FROM addressed),
step_texts AS (
  SELECT region_code, place_text, unnest([
    {'n': 1, 'step': 1, 'mode': 'keyword', 'query': trim(place_text)},
    {'n': 2, 'step': 2, 'mode': 'keyword', 'query': nullif(stripped, '')},
    {'n': 3, 'step': 3, 'mode': 'keyword', 'query': nullif(cleaned, '')},
    {'n': 4, 'step': 4, 'mode': 'keyword', 'query': address || ' ' || building},
    {'n': 5, 'step': 4, 'mode': 'address', 'query': address},
    {'n': 6, 'step': 4, 'mode': 'keyword', 'query': CASE WHEN building IS NULL THEN address END},
    {'n': 7, 'step': 5, 'mode': 'keyword', 'query': nullif(CASE WHEN length(split_part(cleaned, ' ', 1)) >= 2 THEN split_part(cleaned, ' ', 1) ELSE cleaned END, '')}
  ], recursive := true) FROM parts),
step_hits AS (
  SELECT region_code, place_text, step, g.lat, g.lng FROM step_texts JOIN place_gazetteer g USING (region_code, mode, query)
  QUALIFY row_number() OVER (PARTITION BY region_code, place_text ORDER BY n, place_id) = 1)
SELECT region_code, place_text, step, lat, lng, tickets FROM parts LEFT JOIN step_hits USING (region_code, place_text)
