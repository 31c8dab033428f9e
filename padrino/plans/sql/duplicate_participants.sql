WITH c AS (
    SELECT applicant_id, count(*) AS rows, count(DISTINCT godfather_id) AS referrers
    FROM referral_participants WHERE applicant_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
),
d AS (
    SELECT applicant_id, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM referral_participants) WHERE applicant_id IS NOT NULL GROUP BY 1
)
SELECT c.applicant_id, c.rows, c.referrers, c.rows - d.distinct_rows AS exact_copies
FROM c JOIN d ON d.applicant_id = c.applicant_id
