-- Local start of the journey at which the running non-strange count first equals the goal.
WITH rows AS (
    SELECT DISTINCT applicant_id, dateline_dttm, first_do_local_dttm, conditions_required_do
    FROM referral_participants WHERE conditions_required_do >= 1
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
keys AS (SELECT DISTINCT applicant_id, dateline_dttm FROM referral_participants),
counted AS (
    SELECT k.applicant_id, k.dateline_dttm, x.sk_journey, x.local_start,
           row_number() OVER (PARTITION BY k.applicant_id, k.dateline_dttm ORDER BY x.local_start, x.sk_journey) AS n
    FROM keys k
    JOIN dropoffs x ON x.applicant_id = k.applicant_id
    WHERE x.local_start < k.dateline_dttm AND x.sk_journey NOT IN (SELECT sk_journey FROM strange)
)
SELECT r.applicant_id, r.dateline_dttm, c.local_start AS goal_reached_local,
       date_diff('microsecond', r.first_do_local_dttm, c.local_start) / 86400000000.0 AS days_to_goal
FROM rows r
JOIN counted c ON c.applicant_id = r.applicant_id AND c.dateline_dttm = r.dateline_dttm
               AND c.n = r.conditions_required_do
