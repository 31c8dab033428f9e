-- Completed journeys of open participants' drivers, started (UTC) before midnight two days after a deadline date.
WITH chosen AS (
    SELECT applicant_id, max(CAST(CAST(dateline_dttm AS DATE) + INTERVAL 2 DAY AS TIMESTAMP)) AS bound
    FROM referral_participants
    WHERE state IS NOT NULL AND state <> 'obsolete' AND applicant_id IS NOT NULL AND dateline_dttm IS NOT NULL
    GROUP BY applicant_id
)
SELECT DISTINCT j.id_journey AS journey_id, d.id_driver AS driver_id, e.ds_end_state AS end_state,
       j.tm_start_utc_at AS start_at, r.id_region AS region_id, t.ds_alerts AS alerts, t.ds_pricing_source
FROM ops_fac_journey j
JOIN ops_dim_end_state e ON e.sk_end_state = j.fk_end_state_id AND e.ds_end_state = 'drop off'
JOIN ops_dim_driver d ON d.sk_driver = j.fk_driver_id
JOIN chosen c ON c.applicant_id = d.id_driver
JOIN ops_fac_journeytotals t ON t.fk_journey_id = j.sk_journey
JOIN ops_dim_region r ON r.sk_region = j.fk_region_id
WHERE j.tm_start_utc_at < c.bound
