WITH fresh AS (${first_dropoff_per_driver}),
both_sides AS (
    SELECT coalesce(u.fk_driver_id, f.fk_driver_id) AS fk_driver_id, u.sk_journey AS upstream_sk_journey,
           f.sk_journey AS fresh_sk_journey
    FROM ops_fac_journey_min_do_driver u FULL JOIN fresh f ON f.fk_driver_id = u.fk_driver_id
)
SELECT fk_driver_id, upstream_sk_journey, fresh_sk_journey,
       CASE WHEN upstream_sk_journey IS NULL THEN 'missing_upstream'
            WHEN fresh_sk_journey IS NULL THEN 'not_in_facts'
            ELSE 'different_journey' END AS status
FROM both_sides
WHERE upstream_sk_journey IS NULL OR fresh_sk_journey IS NULL OR upstream_sk_journey <> fresh_sk_journey
