-- Working-day tickets of the second ticket system, numbered per region, with the coordinates of their places.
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
  QUALIFY row_number() OVER (PARTITION BY region_code, place_text ORDER BY n, place_id) = 1),
-- Two passes, since a road ending may itself follow another one.
unfound AS (
  SELECT *, trim(regexp_replace(regexp_replace(regexp_replace(stripped, '사이|삼거리|방면|방향|부근|인근|주변|앞|뒤|옆|입구|출구|맞은편|건너편|근처', '', 'g'), '([로길])([가-힣])', '\1 \2', 'g'), '([로길])([가-힣])', '\1 \2', 'g')) AS bare
  FROM parts ANTI JOIN step_hits USING (region_code, place_text)),
attempt_texts AS (
  SELECT region_code, place_text, unnest([
    {'attempt': 1, 'mode': 'address', 'query': CASE WHEN regexp_matches(cleaned, '^[가-힣]+[동리] ?[0-9]') THEN cleaned END},
    {'attempt': 2, 'mode': 'keyword', 'query': nullif(regexp_extract(cleaned, '^([가-힣0-9]+[로길]) (.+)$', 2), '')},
    {'attempt': 3, 'mode': 'address', 'query': nullif(regexp_extract(cleaned, '^([가-힣0-9]+[로길]) (.+)$', 1), '')},
    {'attempt': 4, 'mode': 'keyword', 'query': nullif(bare, '')},
    {'attempt': 5, 'mode': 'keyword', 'query': CASE WHEN length(split_part(bare, ' ', 1)) > 2 THEN split_part(bare, ' ', 1) END}
  ], recursive := true) FROM unfound),
attempt_hits AS (
  SELECT region_code, place_text, attempt, g.lat, g.lng FROM attempt_texts JOIN place_gazetteer g USING (region_code, mode, query)
  QUALIFY row_number() OVER (PARTITION BY region_code, place_text ORDER BY attempt, place_id) = 1),
positions AS (SELECT region_code, place_text, lat, lng FROM step_hits UNION ALL SELECT region_code, place_text, lat, lng FROM attempt_hits),
tickets AS (SELECT DISTINCT ticket_no, region_code, place_text, try_cast(date_text || ' ' || time_text AS TIMESTAMP) AS enforced_at FROM office_exports),
working AS (
  SELECT * FROM tickets t WHERE enforced_at >= '2024-08-01' AND enforced_at < '2025-08-01' AND isodow(enforced_at) <= 5
    AND NOT EXISTS (SELECT 1 FROM holidays h WHERE h.holiday_date = CAST(t.enforced_at AS DATE) AND (h.region_code IS NULL OR h.region_code = t.region_code)))
SELECT region_code, row_number() OVER (PARTITION BY region_code ORDER BY enforced_at, ticket_no) AS enforcement_id, ticket_no, enforced_at,
  '평일' AS day_type, trim(regexp_replace(place_text, '\s+', ' ', 'g')) AS place_text, lat, lng,
  CASE WHEN lat IS NULL THEN '실패' ELSE '성공' END AS geocode_status
FROM working LEFT JOIN positions USING (region_code, place_text)
