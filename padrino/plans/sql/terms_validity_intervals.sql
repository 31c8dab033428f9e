-- One winning row per (region, stamp); valid until the region's next stamp.
WITH winners AS (
    SELECT *, row_number() OVER (
        PARTITION BY region_id, created_at
        ORDER BY required_do_num DESC, week_num_limit DESC, amount_granted_godfather DESC,
                 amount_granted_applicant DESC, currency DESC, currency_factor DESC, tax_code DESC) AS rn
    FROM referral_region_config
    WHERE created_at IS NOT NULL
)
SELECT region_id, created_at AS valid_from,
       lead(created_at) OVER (PARTITION BY region_id ORDER BY created_at) AS valid_to,
       required_do_num, week_num_limit, amount_granted_godfather, amount_granted_applicant,
       currency, currency_factor, tax_code
FROM winners WHERE rn = 1
