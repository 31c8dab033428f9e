-- First row of each bonus id that was never synchronised, if its amount is positive.
SELECT id, referral_bonus_id, region_id, driver_id, amount, currency, currency_factor, tax_code, amount_dated_at, category, created_at_utc
FROM (
    SELECT *, row_number() OVER (PARTITION BY referral_bonus_id ORDER BY created_at_utc, id) AS rn,
           bool_or(sended_to_couch IS NOT NULL OR couchdb_id IS NOT NULL) OVER (PARTITION BY referral_bonus_id) AS marked
    FROM referral_bonus_request
) WHERE rn = 1 AND NOT marked AND amount > 0
