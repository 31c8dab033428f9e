WITH c AS (
    SELECT *, max(created_at) OVER (PARTITION BY region_id) AS newest FROM referral_region_config
),
ties AS (SELECT region_id, count(*) AS n FROM c WHERE created_at = newest GROUP BY 1)
SELECT region_id, created_at, 'null_version' AS issue FROM c WHERE created_at IS NULL
UNION ALL
SELECT c.region_id, c.created_at, 'tied_newest' FROM c JOIN ties t ON t.region_id = c.region_id
WHERE c.created_at = c.newest AND t.n > 1
UNION ALL
SELECT region_id, created_at, 'unknown_region' FROM c
WHERE region_id IS NULL OR region_id NOT IN (SELECT id_region FROM ops_dim_region)
UNION ALL
SELECT region_id, created_at, 'bad_terms' FROM c
WHERE required_do_num <= 0 OR week_num_limit <= 0 OR currency_factor <= 0
   OR amount_granted_godfather < 0 OR amount_granted_applicant < 0
