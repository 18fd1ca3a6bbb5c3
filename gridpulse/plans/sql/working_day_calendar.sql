-- Air readings on dates that are working days in the region's tickets.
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
), r AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY station_code, source_file, measured_text
      ORDER BY (pm10 IS NOT NULL)::INT + (pm25 IS NOT NULL)::INT + (o3 IS NOT NULL)::INT
             + (no2 IS NOT NULL)::INT + (co IS NOT NULL)::INT + (so2 IS NOT NULL)::INT DESC,
               pm10 DESC NULLS LAST, pm25 DESC NULLS LAST, o3 DESC NULLS LAST, no2 DESC NULLS LAST,
               co DESC NULLS LAST, so2 DESC NULLS LAST) AS rn
    FROM air_readings) WHERE rn = 1
),
lbl AS (
  SELECT r.*,
    CASE WHEN regexp_matches(measured_text, '^\d{4}-\d{2}-\d{2} \d{2}:00$')
           THEN try_strptime(substr(measured_text, 1, 10), '%Y-%m-%d')
         WHEN regexp_matches(measured_text, '^\d{2}-\d{2}-\d{2}$')
           THEN try_strptime(regexp_extract(source_file, '(^|[^0-9])([0-9]{4})([^0-9]|$)', 2)
                             || '-' || substr(measured_text, 1, 5), '%Y-%m-%d')
    END AS day,
    CASE WHEN regexp_matches(measured_text, '^\d{4}-\d{2}-\d{2} \d{2}:00$') THEN CAST(substr(measured_text, 12, 2) AS INTEGER)
         WHEN regexp_matches(measured_text, '^\d{2}-\d{2}-\d{2}$') THEN CAST(substr(measured_text, 7, 2) AS INTEGER)
    END AS hh
  FROM r
),
p AS (
  SELECT lbl.* EXCLUDE (day, hh), day + to_hours(hh) AS measured_at,
         CAST(year(day + to_hours(hh)) AS INTEGER) AS analysis_year,
         CAST(month(day + to_hours(hh)) AS INTEGER) AS analysis_month,
         CAST(hour(day + to_hours(hh)) AS INTEGER) AS hour_of_day
  FROM lbl WHERE hh BETWEEN 1 AND 24 AND day IS NOT NULL
),
wk AS (
  SELECT DISTINCT region_code, CAST(enforced_at AS DATE) AS d FROM t
  WHERE enforced_at >= TIMESTAMP '2025-01-01' AND enforced_at < TIMESTAMP '2026-01-01'
    AND isodow(enforced_at) <= 5
    AND NOT EXISTS (SELECT 1 FROM holidays h WHERE h.holiday_date = CAST(t.enforced_at AS DATE)
                    AND (h.region_code IS NULL OR h.region_code = t.region_code))
)
SELECT p.station_code, p.measured_at, p.no2, p.co
FROM p JOIN air_stations s USING (station_code)
WHERE EXISTS (SELECT 1 FROM wk WHERE wk.region_code = s.region_code AND wk.d = CAST(p.measured_at AS DATE))
