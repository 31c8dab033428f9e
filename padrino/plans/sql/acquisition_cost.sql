-- Ledger cost per valid drop-off of enrolled applicants, by first region, cohort week and currency.
WITH people AS (
    SELECT applicant_id, first_do_region_id AS region_id, CAST(date_trunc('week', first_do_local_dttm) AS DATE) AS cohort_week, currency
    FROM referral_participants
    QUALIFY row_number() OVER (PARTITION BY applicant_id ORDER BY first_do_local_dttm, godfather_id, first_do_region_id, currency) = 1
),
dropoffs AS (
    SELECT d.id_driver AS applicant_id, count(DISTINCT j.sk_journey) AS n
    FROM ops_fac_journey j
    JOIN ops_dim_end_state e ON e.sk_end_state = j.fk_end_state_id AND e.ds_end_state = 'drop off'
    JOIN ops_dim_driver d ON d.sk_driver = j.fk_driver_id
    WHERE j.sk_journey NOT IN (
        SELECT fk_journey_id FROM ops_fac_journeytotals WHERE ds_alerts LIKE '%distance_too_short%' OR ds_alerts LIKE '%duration_too_short%')
    GROUP BY d.id_driver
),
legs AS (
    SELECT DISTINCT p.region_id, p.cohort_week, p.currency, l.id, l.amount
    FROM people p
    JOIN referral_participants r ON r.applicant_id = p.applicant_id
    JOIN referral_bonus_request l ON l.currency = p.currency
     AND l.referral_bonus_id IN (r.godfather_id || '_' || r.applicant_id || '_referrer', r.godfather_id || '_' || r.applicant_id || '_referred')
),
cost AS (SELECT region_id, cohort_week, currency, sum(amount) AS paid FROM legs GROUP BY ALL),
active AS (
    SELECT p.region_id, p.cohort_week, p.currency, count(*) AS applicants, CAST(coalesce(sum(n), 0) AS BIGINT) AS dropoffs
    FROM people p LEFT JOIN dropoffs USING (applicant_id) GROUP BY ALL
)
SELECT region_id, cohort_week, currency, applicants, dropoffs, CAST(coalesce(paid, 0) AS BIGINT) AS cost_minor,
       coalesce(paid, 0) / nullif(dropoffs, 0) AS cost_per_dropoff
FROM active LEFT JOIN cost USING (region_id, cohort_week, currency)
