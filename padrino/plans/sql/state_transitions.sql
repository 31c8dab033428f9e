-- Participant rows per (state before, state after) one refresh (alert rule).
WITH prog AS ${journey_progress},
p AS (
    SELECT r.*,
           ($AS_OF AT TIME ZONE 'UTC') AT TIME ZONE
               CASE WHEN r.timezone IN (SELECT name FROM pg_timezone_names()) THEN r.timezone END AS L,
           g.do_net, g.applicant_id IS NOT NULL AS matched
    FROM referral_participants r
    LEFT JOIN prog g ON g.applicant_id = r.applicant_id AND g.dateline_dttm = r.dateline_dttm
)
SELECT state AS old_state,
       CASE WHEN (state IS NOT NULL AND state <> 'obsolete' AND L IS NOT NULL AND matched) THEN CASE WHEN dateline_dttm < L - INTERVAL 9 DAY THEN 'obsolete' WHEN dateline_dttm < L - INTERVAL 7 DAY THEN 'clear' WHEN do_net >= conditions_required_do THEN 'achieved' WHEN dateline_dttm > L THEN 'on_time' ELSE 'expired' END ELSE state END AS new_state,
       CAST(count(*) AS BIGINT) AS rows
FROM p GROUP BY 1, 2
