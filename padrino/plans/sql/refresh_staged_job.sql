-- Staged refresh: on-time rows updated from the staged journeys (pricing rule); other rows unchanged.
WITH prog AS (
    WITH staged AS (
        SELECT DISTINCT j.id_journey AS journey_id, d.id_driver AS driver_id, j.tm_start_utc_at AS start_at,
               r.id_region AS region_id, t.ds_pricing_source
        FROM ops_fac_journey j
        JOIN ops_dim_end_state e ON e.sk_end_state = j.fk_end_state_id AND e.ds_end_state = 'drop off'
        JOIN ops_dim_driver d ON d.sk_driver = j.fk_driver_id
        JOIN (SELECT applicant_id, max(CAST(CAST(dateline_dttm AS DATE) + INTERVAL 2 DAY AS TIMESTAMP)) AS bound
              FROM referral_participants
              WHERE state = 'on_time' AND applicant_id IS NOT NULL AND dateline_dttm IS NOT NULL
              GROUP BY applicant_id) c ON c.applicant_id = d.id_driver
        JOIN ops_fac_journeytotals t ON t.fk_journey_id = j.sk_journey
        JOIN ops_dim_region r ON r.sk_region = j.fk_region_id
        WHERE j.tm_start_utc_at < c.bound
    ),
    zones AS (
        SELECT DISTINCT id_region,
               CASE WHEN ds_time_zone IN (SELECT name FROM pg_timezone_names()) THEN ds_time_zone END AS zone
        FROM ops_dim_region
    ),
    keys AS (
        SELECT DISTINCT applicant_id, dateline_dttm FROM referral_participants
        WHERE state IS NOT NULL AND state <> 'obsolete'
    ),
    counted AS (
        SELECT k.applicant_id, k.dateline_dttm, s.journey_id,
               bool_or(coalesce(s.ds_pricing_source = 'strange_journey', false)) AS is_strange
        FROM keys k
        JOIN staged s ON s.driver_id = k.applicant_id
        LEFT JOIN zones z ON z.id_region = s.region_id
        WHERE ((s.start_at AT TIME ZONE 'UTC') AT TIME ZONE z.zone) < k.dateline_dttm
        GROUP BY 1, 2, 3
    )
    SELECT applicant_id, dateline_dttm,
           count(*) FILTER (WHERE is_strange) AS do_strange,
           count(*) - count(*) FILTER (WHERE is_strange) AS do_net
    FROM counted GROUP BY 1, 2
),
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
       CASE WHEN (state = 'on_time' AND L IS NOT NULL AND matched) THEN do_net ELSE do_num END AS do_num,
       CASE WHEN (state = 'on_time' AND L IS NOT NULL AND matched) THEN CASE WHEN dateline_dttm < L - INTERVAL 9 DAY THEN 'obsolete' WHEN dateline_dttm < L - INTERVAL 7 DAY THEN 'clear' WHEN do_net >= conditions_required_do THEN 'achieved' WHEN dateline_dttm > L THEN 'on_time' ELSE 'expired' END ELSE state END AS state,
       conditions_week_num,
       conditions_required_do,
       conditions_amount_granted_godfather,
       conditions_amount_granted_applicant,
       bonus_request_id,
       created_at_utc,
       CASE WHEN (state = 'on_time' AND L IS NOT NULL AND matched) THEN $AS_OF ELSE updated_at_utc END AS updated_at_utc,
       CASE WHEN (state = 'on_time' AND L IS NOT NULL AND matched) THEN L ELSE updated_at_local END AS updated_at_local,
       CASE WHEN (state = 'on_time' AND L IS NOT NULL AND matched) THEN coalesce(do_strange, do_strange_num) ELSE do_strange_num END AS do_strange_num,
       currency,
       currency_factor,
       tax_code,
       godfather_fullname
FROM p
