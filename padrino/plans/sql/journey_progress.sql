-- Gross, strange (alert rule) and net completed journeys before each open participant's local deadline.
WITH keys AS (
    SELECT DISTINCT applicant_id, dateline_dttm FROM referral_participants
    WHERE state IS NOT NULL AND state <> 'obsolete'
),
zones AS (
    SELECT sk_region,
           CASE WHEN ds_time_zone IN (SELECT name FROM pg_timezone_names()) THEN ds_time_zone END AS zone
    FROM ops_dim_region
),
dropoffs AS (
    SELECT DISTINCT j.sk_journey, d.id_driver AS applicant_id,
           (j.tm_start_utc_at AT TIME ZONE 'UTC') AT TIME ZONE z.zone AS local_start
    FROM ops_fac_journey j
    JOIN ops_dim_end_state e ON e.sk_end_state = j.fk_end_state_id AND e.ds_end_state = 'drop off'
    JOIN ops_dim_driver d ON d.sk_driver = j.fk_driver_id
    LEFT JOIN zones z ON z.sk_region = j.fk_region_id
),
strange AS (
    SELECT DISTINCT fk_journey_id AS sk_journey FROM ops_fac_journeytotals
    WHERE ds_alerts LIKE '%distance_too_short%' OR ds_alerts LIKE '%duration_too_short%'
),
counted AS (
    SELECT DISTINCT k.applicant_id, k.dateline_dttm, x.sk_journey, s.sk_journey IS NOT NULL AS is_strange
    FROM keys k
    JOIN dropoffs x ON x.applicant_id = k.applicant_id
    LEFT JOIN strange s ON s.sk_journey = x.sk_journey
    WHERE x.local_start < k.dateline_dttm
)
SELECT applicant_id, dateline_dttm,
       CAST(count(*) AS BIGINT) AS do_gross,
       CAST(count(*) FILTER (WHERE is_strange) AS BIGINT) AS do_strange,
       CAST(count(*) - count(*) FILTER (WHERE is_strange) AS BIGINT) AS do_net
FROM counted GROUP BY applicant_id, dateline_dttm
