WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY referral_bonus_id ORDER BY created_at_utc NULLS LAST, id NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY referral_bonus_id) AS copies
    FROM referral_bonus_request
)
SELECT referral_bonus_id, copies,
       CAST(sum(coalesce(amount, 0)) - max(CASE WHEN rn = 1 THEN coalesce(amount, 0) END) AS BIGINT) AS overpaid,
       max(CASE WHEN rn = 1 THEN currency END) AS currency,
       min(created_at_utc) AS first_created_at, max(created_at_utc) AS last_created_at
FROM r WHERE copies > 1 GROUP BY referral_bonus_id, copies
