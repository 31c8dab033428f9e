-- Referrals whose first drop-off local date lies in (D-5, D), with deadline and the terms in force at the run.
WITH terms AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY region_id
            ORDER BY created_at DESC, required_do_num DESC, week_num_limit DESC, amount_granted_godfather DESC,
                     amount_granted_applicant DESC, currency DESC, currency_factor DESC, tax_code DESC) AS rn
        FROM referral_region_config
        WHERE created_at IS NOT NULL AND created_at <= $AS_OF
    ) WHERE rn = 1
)
SELECT r.applicant_id, r.applicant_email, r.applicant_fullname, r.first_do_journey_id, r.first_do_local_dttm,
       r.first_do_local_dttm + (7 * t.week_num_limit + 1) * INTERVAL 1 DAY AS dateline_dttm,
       r.first_do_region_id, r.timezone, r.first_do_agency_id, r.applicant_code, r.godfather_id,
       CAST(0 AS BIGINT) AS do_num, 'on_time' AS state,
       t.week_num_limit AS conditions_week_num, t.required_do_num AS conditions_required_do,
       t.amount_granted_godfather AS conditions_amount_granted_godfather,
       t.amount_granted_applicant AS conditions_amount_granted_applicant,
       CAST(NULL AS VARCHAR) AS bonus_request_id, $AS_OF AS created_at_utc, $AS_OF AS updated_at_utc,
       CAST(NULL AS TIMESTAMP) AS updated_at_local, CAST(0 AS BIGINT) AS do_strange_num,
       t.currency, t.currency_factor, t.tax_code, r.godfather_fullname
FROM ${attribute_referrals} r
JOIN terms t ON t.region_id = r.first_do_region_id
WHERE r.first_do_local_date > CAST($AS_OF AS DATE) - INTERVAL 5 DAY
  AND r.first_do_local_date < CAST($AS_OF AS DATE)
