SELECT lower(trim(ds_email, ' ')) AS email, count(DISTINCT id_user) AS users,
       count(DISTINCT id_user) FILTER (WHERE fk_company_id IS NOT NULL AND fk_company_id <> -1) AS valid_referrers
FROM ops_dim_user
WHERE ds_email IS NOT NULL AND lower(trim(ds_email, ' ')) <> ''
GROUP BY 1 HAVING count(DISTINCT id_user) > 1
