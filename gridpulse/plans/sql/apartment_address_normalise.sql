-- Lot addresses cut after the lot number; road addresses first comma part.
WITH b AS (
  SELECT kapt_code, regexp_replace(regexp_replace(regexp_replace(split_part(jibun_address, ',', 1), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g') AS base,
    nullif(regexp_replace(regexp_replace(regexp_replace(split_part(road_address, ',', 1), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g'), '') AS road
  FROM apartment_complexes
),
c AS (SELECT *, regexp_extract(base, '^(.+?\s[0-9]+(?:-[0-9]+)?)', 1) AS cut FROM b)
SELECT kapt_code, nullif(regexp_replace(regexp_replace(CASE WHEN cut <> '' THEN cut ELSE base END, '-+$', ''), '^\s+|\s+$', '', 'g'), '') AS address, road FROM c
