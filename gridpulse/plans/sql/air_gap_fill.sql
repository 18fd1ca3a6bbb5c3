-- Interpolation, then station-month-hour, region-month-hour and region means.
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
s AS (
  SELECT station_code, measured_at, measured_text, source_file, no2, co, analysis_month, hour_of_day,
         row_number() OVER (PARTITION BY station_code ORDER BY measured_at, measured_text, source_file) AS i
  FROM p
),
w AS (
  SELECT *,
    max(CASE WHEN no2 IS NOT NULL THEN i END) OVER (PARTITION BY station_code ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_p,
    min(CASE WHEN no2 IS NOT NULL THEN i END) OVER (PARTITION BY station_code ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n_q,
    max(CASE WHEN co IS NOT NULL THEN i END) OVER (PARTITION BY station_code ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c_p,
    min(CASE WHEN co IS NOT NULL THEN i END) OVER (PARTITION BY station_code ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS c_q
  FROM s
),
v AS (
  SELECT w.*,
    (SELECT no2 FROM s s2 WHERE s2.station_code = w.station_code AND s2.i = w.n_p) AS n_vp,
    (SELECT no2 FROM s s2 WHERE s2.station_code = w.station_code AND s2.i = w.n_q) AS n_vq,
    (SELECT co FROM s s2 WHERE s2.station_code = w.station_code AND s2.i = w.c_p) AS c_vp,
    (SELECT co FROM s s2 WHERE s2.station_code = w.station_code AND s2.i = w.c_q) AS c_vq
  FROM w
),
ip AS (
  SELECT station_code, measured_at, analysis_month, hour_of_day, no2 IS NOT NULL AS n0, co IS NOT NULL AS c0,
    CASE WHEN no2 IS NOT NULL THEN no2
         WHEN (n_p IS NOT NULL AND i - n_p <= 2) OR (n_q IS NOT NULL AND n_q - i <= 2) THEN
           CASE WHEN n_p IS NOT NULL AND n_q IS NOT NULL THEN n_vp + (n_vq - n_vp) * (i - n_p) / (n_q - n_p)
                WHEN n_p IS NOT NULL THEN n_vp ELSE n_vq END END AS no2,
    CASE WHEN co IS NOT NULL THEN co
         WHEN (c_p IS NOT NULL AND i - c_p <= 2) OR (c_q IS NOT NULL AND c_q - i <= 2) THEN
           CASE WHEN c_p IS NOT NULL AND c_q IS NOT NULL THEN c_vp + (c_vq - c_vp) * (i - c_p) / (c_q - c_p)
                WHEN c_p IS NOT NULL THEN c_vp ELSE c_vq END END AS co
  FROM v
),
x AS (SELECT ip.*, st.region_code FROM ip LEFT JOIN air_stations st USING (station_code)),
m AS (
  SELECT x.*,
    avg(no2) OVER (PARTITION BY station_code, analysis_month, hour_of_day) AS n2,
    avg(co) OVER (PARTITION BY station_code, analysis_month, hour_of_day) AS c2,
    CASE WHEN region_code IS NOT NULL THEN avg(no2) OVER (PARTITION BY region_code, analysis_month, hour_of_day) END AS n3,
    CASE WHEN region_code IS NOT NULL THEN avg(co) OVER (PARTITION BY region_code, analysis_month, hour_of_day) END AS c3,
    CASE WHEN region_code IS NOT NULL THEN avg(no2) OVER (PARTITION BY region_code) END AS n4,
    CASE WHEN region_code IS NOT NULL THEN avg(co) OVER (PARTITION BY region_code) END AS c4
  FROM x
)
SELECT station_code, measured_at,
  coalesce(no2, n2, n3, n4) AS no2, coalesce(co, c2, c3, c4) AS co,
  greatest(
    CASE WHEN n0 THEN 0 WHEN no2 IS NOT NULL THEN 1 WHEN n2 IS NOT NULL THEN 2 WHEN n3 IS NOT NULL THEN 3 WHEN n4 IS NOT NULL THEN 4 END,
    CASE WHEN c0 THEN 0 WHEN co IS NOT NULL THEN 1 WHEN c2 IS NOT NULL THEN 2 WHEN c3 IS NOT NULL THEN 3 WHEN c4 IS NOT NULL THEN 4 END
  ) AS tier
FROM m
