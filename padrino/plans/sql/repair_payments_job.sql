-- Legs missing from the ledger although the participant is stamped or its other leg was paid.
WITH legs AS (
    SELECT *, godfather_id || '_' || applicant_id || '_referrer' AS id, godfather_id AS payee, conditions_amount_granted_godfather AS amount
    FROM referral_participants
    UNION ALL
    SELECT *, godfather_id || '_' || applicant_id || '_referred', applicant_id, conditions_amount_granted_applicant FROM referral_participants
),
paid AS (
    SELECT DISTINCT godfather_id, applicant_id, created_at_utc, dateline_dttm FROM legs
    WHERE amount > 0 AND id IN (SELECT referral_bonus_id FROM referral_bonus_request)
),
lost AS (
    SELECT l.*, row_number() OVER (PARTITION BY id ORDER BY created_at_utc, dateline_dttm, first_do_region_id, timezone, amount) AS rn
    FROM legs l
    WHERE amount > 0 AND id IS NOT NULL
      AND id NOT IN (SELECT referral_bonus_id FROM referral_bonus_request)
      AND id NOT IN (SELECT referral_bonus_id FROM ${bonus_requests})
      AND (bonus_request_id IS NOT NULL OR EXISTS (
          SELECT 1 FROM paid p WHERE p.godfather_id = l.godfather_id AND p.applicant_id = l.applicant_id
            AND p.created_at_utc = l.created_at_utc AND p.dateline_dttm = l.dateline_dttm))
)
SELECT id AS referral_bonus_id, first_do_region_id AS region_id, timezone, payee AS driver_id, amount, currency, currency_factor, tax_code,
       CAST(CAST($AS_OF AS DATE) - INTERVAL 1 DAY AS DATE) AS amount_dated_at,
       'referral reward; referrer ' || godfather_id || '; applicant ' || applicant_id AS notes,
       'Reward for referral of ' || applicant_fullname || ' <' || applicant_email || '>' AS explanation,
       'referral' AS category, $AS_OF AS created_at_utc
FROM lost WHERE rn = 1
