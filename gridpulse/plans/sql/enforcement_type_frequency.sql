-- Ticket kinds per region with share and rank, most common first.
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
g AS (SELECT region_code, enforcement_type, count(DISTINCT event_id) AS tickets FROM t GROUP BY ALL),
n AS (SELECT region_code, count(DISTINCT event_id) AS total FROM t GROUP BY ALL)
SELECT g.region_code, enforcement_type, tickets, 100.0 * tickets / total AS share_pct,
  CAST(row_number() OVER (PARTITION BY g.region_code ORDER BY tickets DESC, enforcement_type ASC NULLS LAST) AS INTEGER) AS rank
FROM g JOIN n USING (region_code)
