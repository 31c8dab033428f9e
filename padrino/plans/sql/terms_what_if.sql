-- Applicants who met each goal within each time limit whose deadline has passed.
WITH zones AS (
    SELECT sk_region, CASE WHEN ds_time_zone IN (SELECT name FROM pg_timezone_names()) THEN ds_time_zone END AS zone FROM ops_dim_region
),
people AS (
    SELECT DISTINCT applicant_id, first_do_local_dttm, first_do_region_id, timezone FROM referral_participants
    WHERE timezone IN (SELECT name FROM pg_timezone_names())
),
trial AS (
    SELECT p.*, w.weeks, first_do_local_dttm + to_days(CAST(7 * w.weeks + 1 AS INTEGER)) AS deadline
    FROM people p CROSS JOIN (SELECT unnest([1, 2, 3, 4]) AS weeks) w
    WHERE first_do_local_dttm + to_days(CAST(7 * w.weeks + 1 AS INTEGER)) <= ($AS_OF AT TIME ZONE 'UTC') AT TIME ZONE p.timezone
),
dropoffs AS (
    SELECT DISTINCT j.sk_journey, d.id_driver AS applicant_id, (j.tm_start_utc_at AT TIME ZONE 'UTC') AT TIME ZONE z.zone AS local_start
    FROM ops_fac_journey j
    JOIN ops_dim_end_state e ON e.sk_end_state = j.fk_end_state_id AND e.ds_end_state = 'drop off'
    JOIN ops_dim_driver d ON d.sk_driver = j.fk_driver_id
    JOIN zones z ON z.sk_region = j.fk_region_id
    WHERE j.sk_journey NOT IN (
        SELECT fk_journey_id FROM ops_fac_journeytotals
        WHERE ds_alerts LIKE '%distance_too_short%' OR ds_alerts LIKE '%duration_too_short%')
),
net AS (
    SELECT t.applicant_id, t.first_do_local_dttm, t.first_do_region_id, t.timezone, t.weeks, count(DISTINCT x.sk_journey) AS net
    FROM trial t LEFT JOIN dropoffs x ON x.applicant_id = t.applicant_id AND x.local_start < t.deadline
    GROUP BY ALL
)
SELECT first_do_region_id AS region_id, CAST(weeks AS INTEGER) AS weeks, CAST(goal AS INTEGER) AS goal,
       CAST(count(*) AS BIGINT) AS applicants, CAST(count(*) FILTER (WHERE net >= goal) AS BIGINT) AS reaching
FROM net CROSS JOIN (SELECT unnest([5, 10, 15, 20, 25]) AS goal) g GROUP BY ALL
