WITH j AS (
    SELECT DISTINCT j.sk_journey, j.fk_driver_id, j.fk_region_id, j.tm_start_utc_at, j.dt_start_local_at
    FROM ops_fac_journey j
    JOIN ops_dim_end_state e ON e.sk_end_state = j.fk_end_state_id AND e.ds_end_state = 'drop off'
),
f AS (
    SELECT *, row_number() OVER (PARTITION BY fk_driver_id ORDER BY tm_start_utc_at, sk_journey) AS rn FROM j
),
zones AS (
    SELECT sk_region,
           CASE WHEN ds_time_zone IN (SELECT name FROM pg_timezone_names()) THEN ds_time_zone END AS zone
    FROM ops_dim_region
)
SELECT f.sk_journey, f.fk_driver_id, (f.tm_start_utc_at AT TIME ZONE 'UTC') AT TIME ZONE z.zone AS tm_start_local_at,
       f.dt_start_local_at AS first_dropoff_local_date
FROM f LEFT JOIN zones z ON z.sk_region = f.fk_region_id WHERE f.rn = 1
