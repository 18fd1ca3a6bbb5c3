-- Background readings scaled by road/background means per region, month, weekday, hour.
WITH r AS (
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
x AS (SELECT p.*, s.region_code, s.station_kind, CAST(isodow(measured_at) - 1 AS INTEGER) AS wd
      FROM p LEFT JOIN air_stations s USING (station_code)),
road AS (SELECT region_code, analysis_month, wd, hour_of_day, avg(pm10) a, avg(pm25) b, avg(no2) c, avg(co) d
         FROM x WHERE station_kind = 'road' GROUP BY ALL),
bg AS (SELECT region_code, analysis_month, wd, hour_of_day, avg(pm10) a, avg(pm25) b, avg(no2) c, avg(co) d
       FROM x WHERE station_kind = 'background' GROUP BY ALL),
wt AS (
  SELECT road.region_code, road.analysis_month, road.wd, road.hour_of_day,
    CASE WHEN bg.a > 0 THEN road.a / bg.a WHEN bg.a = 0 THEN 1.0 END AS wa,
    CASE WHEN bg.b > 0 THEN road.b / bg.b WHEN bg.b = 0 THEN 1.0 END AS wb,
    CASE WHEN bg.c > 0 THEN road.c / bg.c WHEN bg.c = 0 THEN 1.0 END AS wc,
    CASE WHEN bg.d > 0 THEN road.d / bg.d WHEN bg.d = 0 THEN 1.0 END AS wd2
  FROM road JOIN bg USING (region_code, analysis_month, wd, hour_of_day)
)
SELECT x.station_code, x.measured_at,
  CASE WHEN x.station_kind = 'background' THEN x.pm10 * wt.wa ELSE x.pm10 END AS pm10,
  CASE WHEN x.station_kind = 'background' THEN x.pm25 * wt.wb ELSE x.pm25 END AS pm25,
  CASE WHEN x.station_kind = 'background' THEN x.no2 * wt.wc ELSE x.no2 END AS no2,
  CASE WHEN x.station_kind = 'background' THEN x.co * wt.wd2 ELSE x.co END AS co
FROM x LEFT JOIN wt USING (region_code, analysis_month, wd, hour_of_day)
