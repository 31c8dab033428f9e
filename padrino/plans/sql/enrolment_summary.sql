-- Per region with current terms: appended applicants and skipped (already enrolled) candidates.
WITH terms AS (
    SELECT DISTINCT region_id FROM referral_region_config
    WHERE created_at IS NOT NULL AND created_at <= $AS_OF
),
appended AS (
    SELECT first_do_region_id AS region_id, count(*) AS n FROM ${enrol_job} GROUP BY 1
),
skipped AS (
    SELECT first_do_region_id AS region_id, count(DISTINCT applicant_id) AS n
    FROM ${enrolment_candidates}
    WHERE applicant_id IN (SELECT applicant_id FROM referral_participants)
    GROUP BY 1
)
SELECT t.region_id, CAST(coalesce(a.n, 0) AS BIGINT) AS new_participants,
       CAST(coalesce(s.n, 0) AS BIGINT) AS skipped
FROM terms t
LEFT JOIN appended a ON a.region_id = t.region_id
LEFT JOIN skipped s ON s.region_id = t.region_id
