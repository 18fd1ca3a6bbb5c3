-- Regional complexes with parking count, open flag and idle spaces.
WITH a AS (
  SELECT *,
    CASE WHEN regexp_matches(trim(replace(total_parking, ',', '')), '^[0-9]+$')
         THEN coalesce(try_cast(trim(replace(total_parking, ',', '')) AS INTEGER), 0) ELSE 0 END AS tp,
    CASE region_code WHEN 'bucheon' THEN 0.301 WHEN 'pyeongchon' THEN 0.788 * 105529 / 259171 ELSE 0.301 END AS rate,
    trim(split_part(jibun_address, ',', 1)) AS jb
  FROM apartment_complexes WHERE region_code IS NOT NULL
)
SELECT kapt_code, region_code, trim(complex_name) AS name,
  CASE WHEN jb <> '' THEN jb ELSE road_address END AS address, lat, lng,
  tp AS total_parking,
  CASE WHEN contains(coalesce(open_above, ''), '개방') OR contains(coalesce(open_above, ''), '허용') OR contains(coalesce(open_above, ''), 'Y')
         OR contains(coalesce(open_below, ''), '개방') OR contains(coalesce(open_below, ''), '허용') OR contains(coalesce(open_below, ''), 'Y')
       THEN 'Y' ELSE 'N' END AS is_open,
  CAST(round_even(tp * CAST(rate AS DOUBLE), 0) AS INTEGER) AS open_count
FROM a
