-- The first reason why an applicant with a valid invitation code is not enrolled.
WITH v AS (
    SELECT sk_applicantdetail, applicant_id FROM ${invitation_code_resolution}
    WHERE outcome = 'valid' AND (applicant_id IS NULL
          OR applicant_id NOT IN (SELECT applicant_id FROM referral_participants WHERE applicant_id IS NOT NULL))
),
f AS (
    SELECT v.sk_applicantdetail, m.sk_journey
    FROM v JOIN ops_dim_driver d ON d.id_driver = v.applicant_id AND d.fk_applicant_id = v.sk_applicantdetail
    JOIN ops_fac_journey_min_do_driver m ON m.fk_driver_id = d.sk_driver
    QUALIFY row_number() OVER (PARTITION BY v.sk_applicantdetail ORDER BY m.tm_start_local_at, m.sk_journey) = 1
),
x AS (
    SELECT DISTINCT v.*, f.sk_journey, r.id_region AS first_do_region_id, j.dt_start_local_at AS first_do_local_date
    FROM v LEFT JOIN f ON f.sk_applicantdetail = v.sk_applicantdetail
    LEFT JOIN ops_fac_journey j ON j.sk_journey = f.sk_journey
    LEFT JOIN ops_dim_region r ON r.sk_region = j.fk_region_id
)
SELECT sk_applicantdetail, applicant_id, first_do_region_id, first_do_local_date,
       CASE WHEN applicant_id IS NULL THEN 'not_driver'
            WHEN applicant_id IN (SELECT applicant_id FROM ${enrolment_candidates}) THEN 'due'
            WHEN sk_journey IS NULL THEN 'no_dropoff'
            WHEN NOT EXISTS (SELECT 1 FROM ops_dim_user u WHERE u.id_user = x.applicant_id AND u.ds_email IS NOT NULL) THEN 'no_email'
            WHEN first_do_region_id IS NULL
                 OR first_do_region_id NOT IN (SELECT region_id FROM referral_region_config WHERE created_at <= $AS_OF) THEN 'no_terms'
            WHEN first_do_local_date >= CAST($AS_OF AS DATE) THEN 'later'
            ELSE 'missed' END AS reason
FROM x
