SELECT DISTINCT fk_journey_id AS journey_id, ds_alerts,
       coalesce(ds_alerts LIKE '%distance_too_short%' OR ds_alerts LIKE '%duration_too_short%', false) AS is_strange
FROM ops_fac_journeytotals
