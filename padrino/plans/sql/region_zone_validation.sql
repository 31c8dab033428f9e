WITH bad AS (
    SELECT sk_region, id_region, ds_time_zone,
           CASE WHEN ds_time_zone IS NULL THEN 'null_zone'
                WHEN ds_time_zone NOT IN (SELECT name FROM pg_timezone_names()) THEN 'unknown_zone' END AS reason
    FROM ops_dim_region
)
SELECT b.id_region, b.ds_time_zone, b.reason,
       (SELECT count(DISTINCT sk_journey) FROM ops_fac_journey j WHERE j.fk_region_id = b.sk_region) AS journeys
FROM bad b WHERE b.reason IS NOT NULL
