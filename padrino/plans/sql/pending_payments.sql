WITH rows AS (
    SELECT *, row_number() OVER (PARTITION BY applicant_id, godfather_id
                                 ORDER BY created_at_utc NULLS LAST, dateline_dttm NULLS LAST,
                                          first_do_journey_id NULLS LAST) AS rn
    FROM referral_participants
    WHERE state = 'achieved' AND bonus_request_id IS NULL
      AND (conditions_amount_granted_godfather > 0 OR conditions_amount_granted_applicant > 0)
)
SELECT applicant_id, godfather_id,
       CAST(CASE WHEN conditions_amount_granted_godfather > 0 THEN conditions_amount_granted_godfather ELSE 0 END AS INTEGER) AS due_referrer,
       CAST(CASE WHEN conditions_amount_granted_applicant > 0 THEN conditions_amount_granted_applicant ELSE 0 END AS INTEGER) AS due_applicant,
       currency,
       CAST(floor(date_diff('microsecond',
             ($AS_OF AT TIME ZONE 'UTC') AT TIME ZONE
                 CASE WHEN timezone IN (SELECT name FROM pg_timezone_names()) THEN timezone END,
             dateline_dttm + INTERVAL 7 DAY) / 86400000000.0) AS INTEGER) AS days_to_clear
FROM rows WHERE rn = 1
