-- Stored participants with recounted drop-offs, the state ladder in local time and audit stamps.
WITH prog AS ${journey_progress},
p AS (
    SELECT r.*,
           ($AS_OF AT TIME ZONE 'UTC') AT TIME ZONE
               CASE WHEN r.timezone IN (SELECT name FROM pg_timezone_names()) THEN r.timezone END AS L,
           g.do_net, g.do_strange, g.applicant_id IS NOT NULL AS matched
    FROM referral_participants r
    LEFT JOIN prog g ON g.applicant_id = r.applicant_id AND g.dateline_dttm = r.dateline_dttm
)
SELECT applicant_id,
       applicant_email,
       applicant_fullname,
       first_do_journey_id,
       first_do_local_dttm,
       dateline_dttm,
       first_do_region_id,
       timezone,
       first_do_agency_id,
       applicant_code,
       godfather_id,
       CASE WHEN (state IS NOT NULL AND state <> 'obsolete' AND L IS NOT NULL AND matched) THEN do_net ELSE do_num END AS do_num,
       CASE WHEN (state IS NOT NULL AND state <> 'obsolete' AND L IS NOT NULL AND matched) THEN CASE WHEN dateline_dttm < L - INTERVAL 9 DAY THEN 'obsolete' WHEN dateline_dttm < L - INTERVAL 7 DAY THEN 'clear' WHEN do_net >= conditions_required_do THEN 'achieved' WHEN dateline_dttm > L THEN 'on_time' ELSE 'expired' END ELSE state END AS state,
       conditions_week_num,
       conditions_required_do,
       conditions_amount_granted_godfather,
       conditions_amount_granted_applicant,
       bonus_request_id,
       created_at_utc,
       CASE WHEN (state IS NOT NULL AND state <> 'obsolete' AND L IS NOT NULL AND matched) THEN $AS_OF ELSE updated_at_utc END AS updated_at_utc,
       CASE WHEN (state IS NOT NULL AND state <> 'obsolete' AND L IS NOT NULL AND matched) THEN L ELSE updated_at_local END AS updated_at_local,
       CASE WHEN (state IS NOT NULL AND state <> 'obsolete' AND L IS NOT NULL AND matched) THEN coalesce(do_strange, do_strange_num) ELSE do_strange_num END AS do_strange_num,
       currency,
       currency_factor,
       tax_code,
       godfather_fullname
FROM p
