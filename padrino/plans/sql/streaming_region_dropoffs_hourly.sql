WITH j AS (
    SELECT DISTINCT j.sk_journey, j.fk_region_id, j.tm_start_utc_at
    FROM ops_fac_journey j
    JOIN ops_dim_end_state e ON e.sk_end_state = j.fk_end_state_id AND e.ds_end_state = 'drop off'
)
SELECT r.id_region AS region_id, date_trunc('hour', j.tm_start_utc_at) AS window_start, count(*) AS dropoffs
FROM j JOIN ops_dim_region r ON r.sk_region = j.fk_region_id GROUP BY 1, 2
