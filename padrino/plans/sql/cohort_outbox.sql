-- Cohort ids in code-point order, in buckets of 10000, each as a JSON array.
WITH numbered AS (
    SELECT applicant_id, row_number() OVER (ORDER BY applicant_id) - 1 AS pos
    FROM (SELECT DISTINCT applicant_id FROM referral_participants WHERE applicant_id IS NOT NULL)
)
SELECT CAST(pos // 10000 AS INTEGER) AS bucket,
       list(applicant_id ORDER BY applicant_id) AS ids,
       CAST(json_object('ids', list(applicant_id ORDER BY applicant_id)) AS VARCHAR) AS payload
FROM numbered GROUP BY 1
