WITH iv AS (${terms_validity_intervals}),
j AS (
    SELECT p.*, iv.region_id AS iv_region, iv.required_do_num, iv.week_num_limit, iv.amount_granted_godfather,
           iv.amount_granted_applicant, iv.currency AS t_currency, iv.currency_factor AS t_currency_factor,
           iv.tax_code AS t_tax_code
    FROM referral_participants p
    LEFT JOIN iv ON iv.region_id = p.first_do_region_id AND iv.valid_from <= p.created_at_utc
                 AND (iv.valid_to IS NULL OR p.created_at_utc < iv.valid_to)
),
d AS (
    SELECT applicant_id, godfather_id, created_at_utc, iv_region,
           list_filter([
               CASE WHEN conditions_required_do IS DISTINCT FROM required_do_num THEN 'conditions_required_do' END,
               CASE WHEN conditions_week_num IS DISTINCT FROM week_num_limit THEN 'conditions_week_num' END,
               CASE WHEN conditions_amount_granted_godfather IS DISTINCT FROM amount_granted_godfather
                    THEN 'conditions_amount_granted_godfather' END,
               CASE WHEN conditions_amount_granted_applicant IS DISTINCT FROM amount_granted_applicant
                    THEN 'conditions_amount_granted_applicant' END,
               CASE WHEN currency IS DISTINCT FROM t_currency THEN 'currency' END,
               CASE WHEN currency_factor IS DISTINCT FROM t_currency_factor THEN 'currency_factor' END,
               CASE WHEN tax_code IS DISTINCT FROM t_tax_code THEN 'tax_code' END
           ], lambda x: x IS NOT NULL) AS diffs
    FROM j
)
SELECT applicant_id, godfather_id, created_at_utc,
       CASE WHEN iv_region IS NULL THEN 'no_terms' ELSE 'differs' END AS status,
       CASE WHEN iv_region IS NULL THEN CAST([] AS VARCHAR[]) ELSE diffs END AS differing
FROM d WHERE iv_region IS NULL OR len(diffs) > 0
