-- Weekday name, day type and week part per ticket with a time.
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
SELECT event_id,
  CASE isodow(enforced_at) WHEN 1 THEN '월요일' WHEN 2 THEN '화요일' WHEN 3 THEN '수요일' WHEN 4 THEN '목요일'
       WHEN 5 THEN '금요일' WHEN 6 THEN '토요일' WHEN 7 THEN '일요일' END AS day_name,
  CASE WHEN isodow(enforced_at) <= 5 THEN '평일' WHEN isodow(enforced_at) = 6 THEN '토요일' ELSE '일요일' END AS day_type,
  CASE WHEN isodow(enforced_at) <= 5 THEN '평일' ELSE '주말' END AS week_part
FROM t WHERE enforced_at IS NOT NULL
