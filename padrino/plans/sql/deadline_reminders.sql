WITH p AS (
    SELECT *, ($AS_OF AT TIME ZONE 'UTC') AT TIME ZONE
                  CASE WHEN timezone IN (SELECT name FROM pg_timezone_names()) THEN timezone END AS L
    FROM referral_participants
),
rows AS (
    SELECT *, row_number() OVER (PARTITION BY applicant_id, dateline_dttm
                                 ORDER BY created_at_utc NULLS LAST, godfather_id NULLS LAST, do_num NULLS LAST) AS rn
    FROM p
    WHERE state = 'on_time' AND L IS NOT NULL AND dateline_dttm > L AND dateline_dttm <= L + INTERVAL 48 HOUR
      AND do_num < conditions_required_do
)
SELECT applicant_id, dateline_dttm, godfather_id, CAST(conditions_required_do - do_num AS BIGINT) AS remaining,
       date_diff('microsecond', L, dateline_dttm) / 3600000000.0 AS hours_left
FROM rows WHERE rn = 1
