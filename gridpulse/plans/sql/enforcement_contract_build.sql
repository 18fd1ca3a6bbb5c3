-- Raw tickets cleaned into the enforcement contract, one row per ticket.
WITH tk AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY loaded_at) AS rn FROM enforcement_events
  ) WHERE rn = 1
),
t AS (
  SELECT event_id, region_code, lat, lng, grid_code, enforcement_type, loaded_at,
    CASE WHEN regexp_matches(enforced_text, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(enforced_text, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_matches(enforced_text, '^\d{4}\.\d{2}\.\d{2} \d{2}:\d{2}$') THEN try_strptime(enforced_text, '%Y.%m.%d %H:%M')
         WHEN regexp_matches(enforced_text, '^\d{8} \d{4}$') THEN try_strptime(enforced_text, '%Y%m%d %H%M')
    END AS enforced_at,
    nullif(trim(regexp_replace(place_text, '\s+', ' ', 'g')), NULL) AS place_text,
    place_text AS raw_place_text
  FROM tk
)
SELECT event_id, region_code, enforced_at,
  CASE isodow(enforced_at) WHEN 1 THEN '월' WHEN 2 THEN '화' WHEN 3 THEN '수' WHEN 4 THEN '목'
       WHEN 5 THEN '금' WHEN 6 THEN '토' WHEN 7 THEN '일' END AS day_of_week,
  place_text, lat, lng, grid_code,
  CASE WHEN lat IS NOT NULL AND lng IS NOT NULL THEN '성공' ELSE '실패' END AS geocode_status
FROM t
