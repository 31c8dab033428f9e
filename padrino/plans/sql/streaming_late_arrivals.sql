WITH j AS (SELECT DISTINCT sk_journey, fk_region_id, tm_start_utc_at, tm_loaded_utc_at FROM ops_fac_journey),
late AS (
    SELECT r.id_region AS region_id, CAST(j.tm_loaded_utc_at AS DATE) AS arrival_date,
           date_diff('microsecond', j.tm_start_utc_at, j.tm_loaded_utc_at) AS delay
    FROM j JOIN ops_dim_region r ON r.sk_region = j.fk_region_id
    WHERE date_diff('microsecond', j.tm_start_utc_at, j.tm_loaded_utc_at) > 86400000000
)
SELECT region_id, arrival_date, count(*) AS late, max(delay) / 3600000000.0 AS max_delay_hours
FROM late GROUP BY 1, 2
