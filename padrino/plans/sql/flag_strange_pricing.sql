SELECT DISTINCT fk_journey_id AS journey_id, ds_pricing_source,
       coalesce(ds_pricing_source = 'strange_journey', false) AS is_strange
FROM ops_fac_journeytotals
