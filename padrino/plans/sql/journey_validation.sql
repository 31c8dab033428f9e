WITH versions AS (
    SELECT sk_journey, count(*) AS n_versions, any_value(fk_driver_id) AS fk_driver_id,
           any_value(fk_region_id) AS fk_region_id, any_value(fk_agency_id) AS fk_agency_id,
           any_value(fk_end_state_id) AS fk_end_state_id, any_value(dt_start_local_at) AS dt_start_local_at,
           any_value(tm_start_utc_at) AS tm_start_utc_at
    FROM (SELECT DISTINCT * FROM ops_fac_journey) GROUP BY sk_journey
),
copies AS (SELECT sk_journey, count(*) AS copies FROM ops_fac_journey GROUP BY 1),
zones AS (
    SELECT sk_region,
           CASE WHEN ds_time_zone IN (SELECT name FROM pg_timezone_names()) THEN ds_time_zone END AS zone
    FROM ops_dim_region
),
r AS (
    SELECT v.*, c.copies,
           CASE WHEN v.n_versions > 1 THEN 'conflicting_copies'
                WHEN v.fk_driver_id NOT IN (SELECT sk_driver FROM ops_dim_driver WHERE sk_driver IS NOT NULL)
                     OR v.fk_driver_id IS NULL THEN 'unknown_driver'
                WHEN v.fk_region_id NOT IN (SELECT sk_region FROM ops_dim_region) OR v.fk_region_id IS NULL THEN 'unknown_region'
                WHEN v.fk_agency_id NOT IN (SELECT sk_agency FROM ops_dim_agency) OR v.fk_agency_id IS NULL THEN 'unknown_agency'
                WHEN v.fk_end_state_id NOT IN (SELECT sk_end_state FROM ops_dim_end_state) OR v.fk_end_state_id IS NULL
                     THEN 'unknown_end_state'
                WHEN v.dt_start_local_at IS NULL THEN 'null_local_date'
                WHEN z.zone IS NOT NULL
                     AND CAST((v.tm_start_utc_at AT TIME ZONE 'UTC') AT TIME ZONE z.zone AS DATE) <> v.dt_start_local_at
                     THEN 'local_date_mismatch'
           END AS reason
    FROM versions v JOIN copies c ON c.sk_journey = v.sk_journey
    LEFT JOIN zones z ON z.sk_region = v.fk_region_id
)
SELECT sk_journey, reason, copies FROM r WHERE reason IS NOT NULL
