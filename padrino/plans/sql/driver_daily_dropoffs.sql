WITH j AS (
    SELECT DISTINCT j.sk_journey, d.id_driver AS driver_id, j.dt_start_local_at AS local_date
    FROM ops_fac_journey j
    JOIN ops_dim_end_state e ON e.sk_end_state = j.fk_end_state_id AND e.ds_end_state = 'drop off'
    JOIN ops_dim_driver d ON d.sk_driver = j.fk_driver_id
    WHERE j.dt_start_local_at IS NOT NULL
),
s AS (SELECT DISTINCT fk_journey_id AS sk_journey FROM ops_fac_journeytotals WHERE ds_pricing_source = 'strange_journey')
SELECT driver_id, local_date, count(*) AS dropoffs, count(s.sk_journey) AS strange
FROM j LEFT JOIN s ON s.sk_journey = j.sk_journey GROUP BY 1, 2
