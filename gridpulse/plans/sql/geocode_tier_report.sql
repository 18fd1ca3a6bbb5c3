-- Places and tickets resolved at each fallback tier per region.
WITH pl AS (SELECT DISTINCT region_code, place_text FROM enforcement_events WHERE place_text IS NOT NULL),
v AS (SELECT region_code, place_text, nullif(regexp_replace(regexp_replace(place_text, '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g'), '') AS v1 FROM pl),
v2 AS (SELECT *, nullif(regexp_replace(regexp_replace(regexp_replace(v1, '\([^)]*\)', '', 'g'), '(?:(?:^|\s+)(?:앞|인근|건너편|부근|옆|사거리|입구|맞은편))+\s*$', ''), '^\s+|\s+$', '', 'g'), '') AS v2 FROM v),
v3 AS (SELECT *, CASE WHEN v2 IS NULL THEN NULL ELSE coalesce(CASE WHEN nullif(regexp_extract(substr(v2, length(regexp_extract(v2, '^([가-힣0-9]+(?:로|길|번길))', 1)) + 1), '^\s*([0-9]+(?:-[0-9]+)?)', 1), '') IS NOT NULL THEN nullif(regexp_extract(v2, '^([가-힣0-9]+(?:로|길|번길))', 1), '') || ' ' || nullif(regexp_extract(substr(v2, length(regexp_extract(v2, '^([가-힣0-9]+(?:로|길|번길))', 1)) + 1), '^\s*([0-9]+(?:-[0-9]+)?)', 1), '') ELSE nullif(regexp_extract(v2, '^([가-힣0-9]+(?:로|길|번길))', 1), '') END, nullif(regexp_extract(v2, '([0-9]+-[0-9]+)', 1), ''), nullif(string_split_regex(regexp_replace(v2, '^\s+|\s+$', '', 'g'), '\s+')[1], '')) END AS v3,
        CASE WHEN length(string_split_regex(regexp_replace(v2, '^\s+|\s+$', '', 'g'), '\s+')[1]) >= 2 THEN string_split_regex(regexp_replace(v2, '^\s+|\s+$', '', 'g'), '\s+')[1] END AS v4
       FROM v2),
cand AS (
  SELECT region_code, place_text, 1 AS tier, 'keyword' AS mode, v1 AS q FROM v3
  UNION ALL SELECT region_code, place_text, 2, 'address', v2 FROM v3
  UNION ALL SELECT region_code, place_text, 3, 'address', v3 FROM v3
  UNION ALL SELECT region_code, place_text, 4, 'keyword', v4 FROM v3
),
lk AS (SELECT region_code, mode, query, min(struct_pack(id := place_id, lat := lat, lng := lng)) AS hit FROM place_gazetteer GROUP BY ALL),
hits AS (
  SELECT c.region_code, c.place_text, min(struct_pack(tier := c.tier, id := lk.hit.id, lat := lk.hit.lat, lng := lk.hit.lng)) AS b
  FROM cand c JOIN lk ON lk.region_code = c.region_code AND lk.mode = c.mode AND lk.query = c.q
  WHERE NOT regexp_matches(c.place_text, '^[0-9\s-]*$')
  GROUP BY ALL
),
fb AS (
  SELECT pl.region_code, pl.place_text, hits.b.tier AS tier, hits.b.lat AS lat, hits.b.lng AS lng
  FROM pl LEFT JOIN hits USING (region_code, place_text)
),
tk AS (SELECT DISTINCT event_id, region_code, place_text FROM enforcement_events WHERE place_text IS NOT NULL),
j AS (SELECT tk.*, coalesce(fb.tier, 0) AS tier FROM tk LEFT JOIN fb USING (region_code, place_text)),
tot AS (SELECT region_code, count(DISTINCT event_id) AS n FROM j GROUP BY ALL)
SELECT j.region_code, CAST(tier AS INTEGER) AS tier, count(DISTINCT place_text) AS places,
  count(DISTINCT event_id) AS tickets, round_even(100.0 * count(DISTINCT event_id) / any_value(tot.n), 1) AS share_pct
FROM j JOIN tot USING (region_code) GROUP BY j.region_code, tier
