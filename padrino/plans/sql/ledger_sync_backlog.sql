SELECT id, referral_bonus_id, driver_id, amount, currency, created_at_utc
FROM referral_bonus_request WHERE sended_to_couch IS NULL OR couchdb_id IS NULL
