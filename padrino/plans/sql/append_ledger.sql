-- Stored ledger plus new legs numbered above every stored id in bonus-id order.
SELECT * FROM referral_bonus_request
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM referral_bonus_request) + row_number() OVER (ORDER BY referral_bonus_id) AS id,
       referral_bonus_id, region_id, timezone, driver_id, amount, currency, currency_factor, tax_code,
       amount_dated_at, notes, explanation, category, created_at_utc,
       CAST(NULL AS VARCHAR) AS sended_to_couch, CAST(NULL AS VARCHAR) AS couchdb_id
FROM ${pay_job}
