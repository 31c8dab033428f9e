-- Newest stamped configuration row per region; ties broken by the greatest term values.
SELECT region_id, required_do_num, week_num_limit, amount_granted_godfather, amount_granted_applicant,
       currency, currency_factor, tax_code, created_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY region_id
        ORDER BY created_at DESC, required_do_num DESC, week_num_limit DESC, amount_granted_godfather DESC,
                 amount_granted_applicant DESC, currency DESC, currency_factor DESC, tax_code DESC) AS rn
    FROM referral_region_config
    WHERE created_at IS NOT NULL
) WHERE rn = 1
