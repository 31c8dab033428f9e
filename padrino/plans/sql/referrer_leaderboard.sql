WITH per AS (
    SELECT first_do_region_id, godfather_id,
           count(DISTINCT applicant_id) FILTER (WHERE state = 'achieved' OR bonus_request_id IS NOT NULL) AS successful,
           count(DISTINCT applicant_id) AS referrals
    FROM referral_participants WHERE godfather_id IS NOT NULL GROUP BY 1, 2
)
SELECT first_do_region_id, CAST(rank AS INTEGER) AS rank, godfather_id, successful, referrals FROM (
    SELECT *, row_number() OVER (PARTITION BY first_do_region_id
                                 ORDER BY successful DESC, referrals DESC, godfather_id) AS rank
    FROM per
) WHERE rank <= 10
