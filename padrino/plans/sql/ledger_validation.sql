WITH r AS (
    SELECT id, referral_bonus_id,
           CASE WHEN referral_bonus_id IS NULL OR region_id IS NULL OR timezone IS NULL OR driver_id IS NULL
                     OR currency IS NULL OR currency_factor IS NULL OR tax_code IS NULL OR category IS NULL
                     OR created_at_utc IS NULL THEN 'null_required'
                WHEN category IS DISTINCT FROM 'referral' THEN 'bad_category'
                WHEN amount IS NULL OR amount <= 0 THEN 'bad_amount'
                WHEN row_number() OVER (PARTITION BY referral_bonus_id
                                        ORDER BY created_at_utc NULLS LAST, id NULLS LAST) > 1 THEN 'repeated_bonus_id'
           END AS reason
    FROM referral_bonus_request
)
SELECT id, referral_bonus_id, reason FROM r WHERE reason IS NOT NULL
