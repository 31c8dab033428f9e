-- Paid and earned amounts per bonus id, payee and currency where they differ, counted over participants in any state.
WITH every_state AS (SELECT * REPLACE ('on_time' AS state) FROM referral_participants),
progress AS (WITH referral_participants AS (SELECT * FROM every_state) SELECT * FROM ${journey_progress}),
rows_ AS (
    SELECT p.*, coalesce(g.do_net, 0) >= p.conditions_required_do AS earned,
           p.bonus_request_id IS NULL AND p.state IN ('on_time', 'achieved', 'expired') AS payable
    FROM referral_participants p LEFT JOIN progress g ON g.applicant_id = p.applicant_id AND g.dateline_dttm = p.dateline_dttm
),
legs AS (
    SELECT godfather_id || '_' || applicant_id || '_referrer' AS referral_bonus_id, godfather_id AS driver_id, currency,
           conditions_amount_granted_godfather AS amount, earned, payable FROM rows_
    UNION ALL
    SELECT godfather_id || '_' || applicant_id || '_referred', applicant_id, currency, conditions_amount_granted_applicant, earned, payable FROM rows_
),
due AS (
    SELECT referral_bonus_id, driver_id, currency, coalesce(max(amount) FILTER (WHERE earned), 0) AS due
    FROM legs WHERE amount > 0 AND referral_bonus_id IS NOT NULL GROUP BY ALL
),
paid AS (SELECT referral_bonus_id, driver_id, currency, coalesce(sum(amount), 0) AS paid FROM referral_bonus_request GROUP BY ALL),
both_ AS (
    SELECT referral_bonus_id, driver_id, currency, CAST(coalesce(due, 0) AS BIGINT) AS due, CAST(coalesce(paid, 0) AS BIGINT) AS paid
    FROM due FULL JOIN paid USING (referral_bonus_id, driver_id, currency)
)
SELECT *, CASE WHEN paid > due THEN 'recover' ELSE 'pay' END AS action
FROM both_
WHERE due <> paid AND (
    referral_bonus_id IN (SELECT referral_bonus_id FROM referral_bonus_request)
    OR referral_bonus_id NOT IN (SELECT referral_bonus_id FROM legs WHERE payable AND amount > 0 AND referral_bonus_id IS NOT NULL))
