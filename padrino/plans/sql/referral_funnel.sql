SELECT first_do_region_id, CAST(date_trunc('week', CAST(first_do_local_dttm AS DATE)) AS DATE) AS cohort_week,
       count(DISTINCT applicant_id) AS enrolled,
       count(DISTINCT applicant_id) FILTER (WHERE state = 'on_time') AS on_time,
       count(DISTINCT applicant_id) FILTER (WHERE state = 'achieved') AS achieved,
       count(DISTINCT applicant_id) FILTER (WHERE state = 'expired') AS expired,
       count(DISTINCT applicant_id) FILTER (WHERE state = 'clear') AS clear,
       count(DISTINCT applicant_id) FILTER (WHERE state = 'obsolete') AS obsolete,
       count(DISTINCT applicant_id) FILTER (WHERE bonus_request_id IS NOT NULL) AS paid
FROM referral_participants GROUP BY 1, 2
