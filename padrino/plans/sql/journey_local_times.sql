WITH j AS (SELECT DISTINCT sk_journey, fk_region_id, tm_start_utc_at, dt_start_local_at FROM ops_fac_journey),
zones AS (
    SELECT sk_region,
           CASE WHEN ds_time_zone IN (SELECT name FROM pg_timezone_names()) THEN ds_time_zone END AS zone
    FROM ops_dim_region
),
l AS (
    SELECT j.sk_journey, (j.tm_start_utc_at AT TIME ZONE 'UTC') AT TIME ZONE z.zone AS local_start, j.dt_start_local_at
    FROM j LEFT JOIN zones z ON z.sk_region = j.fk_region_id
)
SELECT sk_journey, local_start, CAST(local_start AS DATE) AS local_date,
       CAST(local_start AS DATE) <> dt_start_local_at AS date_mismatch
FROM l
