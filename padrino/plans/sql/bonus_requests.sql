-- Payable legs: achieved, unpaid participants with a positive frozen amount per role.
WITH p AS (
    SELECT * FROM referral_participants WHERE state = 'achieved' AND bonus_request_id IS NULL
),
legs AS (
    SELECT godfather_id || '_' || applicant_id || '_referrer' AS referral_bonus_id, first_do_region_id AS region_id,
           timezone, godfather_id AS driver_id, conditions_amount_granted_godfather AS amount, currency,
           currency_factor, tax_code, CAST(CAST($AS_OF AS DATE) - INTERVAL 1 DAY AS DATE) AS amount_dated_at,
           'referral reward; referrer ' || godfather_id || '; applicant ' || applicant_id AS notes,
           'Reward for referral of ' || applicant_fullname || ' <' || applicant_email || '>' AS explanation,
           'referral' AS category, $AS_OF AS created_at_utc, applicant_id, 'godfather' AS type
    FROM p WHERE conditions_amount_granted_godfather > 0
    UNION ALL
    SELECT godfather_id || '_' || applicant_id || '_referred', first_do_region_id, timezone, applicant_id,
           conditions_amount_granted_applicant, currency, currency_factor, tax_code,
           CAST(CAST($AS_OF AS DATE) - INTERVAL 1 DAY AS DATE),
           'referral reward; referrer ' || godfather_id || '; applicant ' || applicant_id,
           'Reward for referral of ' || applicant_fullname || ' <' || applicant_email || '>',
           'referral', $AS_OF, applicant_id, 'applicant'
    FROM p WHERE conditions_amount_granted_applicant > 0
)
SELECT referral_bonus_id, region_id, timezone, driver_id, amount, currency, currency_factor, tax_code,
       amount_dated_at, notes, explanation, category, created_at_utc, applicant_id, type
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY referral_bonus_id
        ORDER BY region_id NULLS FIRST, timezone NULLS FIRST, driver_id NULLS FIRST, amount NULLS FIRST,
                 currency NULLS FIRST, currency_factor NULLS FIRST, tax_code NULLS FIRST, notes NULLS FIRST,
                 explanation NULLS FIRST, applicant_id NULLS FIRST) AS rn
    FROM legs
) WHERE rn = 1
