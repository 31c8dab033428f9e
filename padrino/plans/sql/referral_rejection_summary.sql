WITH res AS (${invitation_code_resolution}),
active AS (
    SELECT DISTINCT d.id_driver AS applicant_id FROM ops_dim_driver d
    WHERE d.sk_driver IN (SELECT fk_driver_id FROM ops_fac_journey_min_do_driver)
)
SELECT outcome, count(*) AS applications, count(res.applicant_id) AS drivers,
       count(*) FILTER (WHERE res.applicant_id IN (SELECT applicant_id FROM active)) AS first_dropoffs
FROM res GROUP BY outcome
