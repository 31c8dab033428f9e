WITH first AS (
    SELECT applicant_id, min(first_do_local_dttm) AS first_do,
           CAST(date_trunc('week', CAST(min(first_do_local_dttm) AS DATE)) AS DATE) AS cohort_week
    FROM referral_participants
    WHERE applicant_id IS NOT NULL AND first_do_local_dttm IS NOT NULL GROUP BY 1
),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM first GROUP BY 1),
zones AS (
    SELECT sk_region,
           CASE WHEN ds_time_zone IN (SELECT name FROM pg_timezone_names()) THEN ds_time_zone END AS zone
    FROM ops_dim_region
),
act AS (
    SELECT DISTINCT f.applicant_id, f.cohort_week,
           CAST(floor(date_diff('microsecond', f.first_do,
                 (j.tm_start_utc_at AT TIME ZONE 'UTC') AT TIME ZONE z.zone) / 604800000000.0) AS INTEGER) AS week_offset
    FROM ops_fac_journey j
    JOIN ops_dim_end_state e ON e.sk_end_state = j.fk_end_state_id AND e.ds_end_state = 'drop off'
    JOIN ops_dim_driver d ON d.sk_driver = j.fk_driver_id
    JOIN first f ON f.applicant_id = d.id_driver
    JOIN zones z ON z.sk_region = j.fk_region_id
    WHERE z.zone IS NOT NULL
)
SELECT a.cohort_week, a.week_offset, s.cohort_size, count(DISTINCT a.applicant_id) AS active
FROM act a JOIN sizes s ON s.cohort_week = a.cohort_week
WHERE a.week_offset >= 0
GROUP BY 1, 2, 3
