WITH ids AS (SELECT DISTINCT referral_bonus_id FROM referral_bonus_request),
pairs AS (
    SELECT applicant_id, godfather_id,
           bool_or(coalesce(conditions_amount_granted_godfather > 0, false)) AS exp_ref,
           bool_or(coalesce(conditions_amount_granted_applicant > 0, false)) AS exp_app,
           count(bonus_request_id) AS stamps,
           count(*) FILTER (WHERE bonus_request_id IS NOT NULL
                            AND bonus_request_id NOT IN (SELECT referral_bonus_id FROM ids WHERE referral_bonus_id IS NOT NULL)) AS stamp_missing
    FROM referral_participants GROUP BY 1, 2
),
p AS (
    SELECT *,
           exp_ref AND (godfather_id || '_' || applicant_id || '_referrer') IN (SELECT referral_bonus_id FROM ids) AS ref_in,
           exp_app AND (godfather_id || '_' || applicant_id || '_referred') IN (SELECT referral_bonus_id FROM ids) AS app_in
    FROM pairs
),
q AS (
    SELECT applicant_id, godfather_id,
           CASE WHEN stamp_missing > 0 THEN 'stamp_not_in_ledger'
                WHEN (coalesce(ref_in, false) OR coalesce(app_in, false)) AND stamps = 0 THEN 'paid_not_stamped'
                WHEN stamps > 0 AND ((exp_ref AND NOT coalesce(ref_in, false)) OR (exp_app AND NOT coalesce(app_in, false)))
                     THEN 'missing_leg'
           END AS issue,
           CAST(coalesce(ref_in, false) AS BIGINT) + CAST(coalesce(app_in, false) AS BIGINT) AS ledger_legs
    FROM p
)
SELECT * FROM q WHERE issue IS NOT NULL
