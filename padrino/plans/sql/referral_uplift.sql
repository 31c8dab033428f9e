-- First four weeks of referred drivers and of drivers who came on their own.
WITH j AS (
    SELECT DISTINCT j.sk_journey, d.id_driver, j.fk_region_id, j.tm_start_utc_at AS start, j.dt_start_local_at
    FROM ops_fac_journey j
    JOIN ops_dim_end_state e ON e.sk_end_state = j.fk_end_state_id AND e.ds_end_state = 'drop off'
    JOIN ops_dim_driver d ON d.sk_driver = j.fk_driver_id
),
f AS (SELECT * FROM j QUALIFY row_number() OVER (PARTITION BY id_driver ORDER BY start, sk_journey) = 1),
a AS (
    SELECT f.id_driver, f.fk_region_id, f.dt_start_local_at,
           count(*) FILTER (WHERE j.start < f.start + INTERVAL 28 DAY) AS early,
           count(*) FILTER (WHERE j.start >= f.start + INTERVAL 21 DAY AND j.start < f.start + INTERVAL 28 DAY) AS last
    FROM f JOIN j ON j.id_driver = f.id_driver GROUP BY ALL
)
SELECT r.id_region AS region_id, CAST(date_trunc('week', a.dt_start_local_at) AS DATE) AS cohort_week,
       CASE WHEN a.id_driver IN (SELECT applicant_id FROM referral_participants WHERE applicant_id IS NOT NULL) THEN 'referred' ELSE 'organic' END AS source,
       CAST(count(*) AS BIGINT) AS drivers, CAST(sum(early) AS BIGINT) AS dropoffs_28d, CAST(count(*) FILTER (WHERE last > 0) AS BIGINT) AS retained
FROM a LEFT JOIN ops_dim_region r ON r.sk_region = a.fk_region_id GROUP BY ALL
