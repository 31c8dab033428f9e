-- Ledger legs per payee, currency and accounting month.
SELECT driver_id, currency, CAST(date_trunc('month', amount_dated_at) AS DATE) AS month,
       count(*) AS legs, count(DISTINCT referral_bonus_id) AS bonus_ids,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount_minor,
       coalesce(sum(CASE WHEN currency_factor <> 0 THEN amount / currency_factor END), 0.0) AS amount_major
FROM referral_bonus_request GROUP BY 1, 2, 3
