-- Tickets of 2025 moved into October, weekday and time of day kept, spread round-robin.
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
),
y AS (SELECT * FROM t WHERE year(enforced_at) = 2025),
days AS (
  SELECT d::DATE AS d, isodow(d) AS wd,
         row_number() OVER (PARTITION BY isodow(d) ORDER BY d) - 1 AS k,
         count(*) OVER (PARTITION BY isodow(d)) AS n
  FROM range(DATE '2025-10-01', DATE '2025-11-01', INTERVAL 1 DAY) AS r(d)
),
o AS (
  SELECT y.*, isodow(enforced_at) AS wd,
         row_number() OVER (PARTITION BY region_code, isodow(enforced_at) ORDER BY enforced_at, event_id) - 1 AS k
  FROM y
)
SELECT o.event_id, o.region_code, o.enforced_at AS source_enforced_at,
  days.d + (o.enforced_at - date_trunc('day', o.enforced_at)) AS enforced_at,
  CASE o.wd WHEN 1 THEN '월' WHEN 2 THEN '화' WHEN 3 THEN '수' WHEN 4 THEN '목'
       WHEN 5 THEN '금' WHEN 6 THEN '토' WHEN 7 THEN '일' END AS day_of_week
FROM o JOIN days ON days.wd = o.wd AND days.k = o.k % days.n
