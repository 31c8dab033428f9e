SELECT region_id, currency, amount_dated_at, count(*) AS legs,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount_minor,
       coalesce(sum(CASE WHEN currency_factor <> 0 THEN amount / currency_factor END), 0.0) AS amount_major
FROM referral_bonus_request GROUP BY 1, 2, 3
