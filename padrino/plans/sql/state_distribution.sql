SELECT first_do_region_id, state, count(*) AS participant_rows, count(DISTINCT applicant_id) AS applicants
FROM referral_participants GROUP BY 1, 2
