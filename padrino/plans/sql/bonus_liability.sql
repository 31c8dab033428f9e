-- Bonus legs that are not in the ledger, by what becomes of them.
WITH legs AS (
    SELECT *, godfather_id || '_' || applicant_id || '_referrer' AS bonus_id, conditions_amount_granted_godfather AS amount FROM referral_participants
    UNION ALL
    SELECT *, godfather_id || '_' || applicant_id || '_referred', conditions_amount_granted_applicant FROM referral_participants
),
open_legs AS (
    SELECT DISTINCT first_do_region_id AS region_id, currency, bonus_id, amount,
           CASE WHEN bonus_request_id IS NOT NULL THEN 'lost'
                WHEN state = 'achieved' THEN 'due'
                WHEN state = 'on_time' THEN 'possible'
                WHEN state IN ('clear', 'obsolete') AND do_num >= conditions_required_do THEN 'forfeited' END AS status
    FROM legs
    WHERE amount > 0 AND bonus_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM referral_bonus_request b WHERE b.referral_bonus_id = bonus_id)
)
SELECT region_id, currency, status, CAST(count(*) AS BIGINT) AS legs, CAST(sum(amount) AS BIGINT) AS amount_minor
FROM open_legs WHERE status IS NOT NULL GROUP BY ALL
