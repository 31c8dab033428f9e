SELECT id, referral_bonus_id, driver_id, amount, currency, created_at_utc FROM (
    SELECT *, row_number() OVER (PARTITION BY referral_bonus_id ORDER BY created_at_utc, id) AS rn
    FROM referral_bonus_request
) WHERE rn = 1
