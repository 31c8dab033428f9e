-- Ledger rows one payment run appends: legs whose bonus id is not stored yet.
SELECT referral_bonus_id, region_id, timezone, driver_id, amount, currency, currency_factor, tax_code,
       amount_dated_at, notes, explanation, category, created_at_utc
FROM ${bonus_requests}
WHERE referral_bonus_id NOT IN (SELECT referral_bonus_id FROM referral_bonus_request WHERE referral_bonus_id IS NOT NULL)
