WITH apps AS (SELECT DISTINCT sk_applicantdetail, ds_driver_invitation_code FROM lgt_fac_applicantdetail),
drv AS (
    SELECT fk_applicant_id AS sk_applicantdetail, min(id_driver) AS applicant_id
    FROM ops_dim_driver WHERE fk_applicant_id IS NOT NULL GROUP BY 1
),
users AS (SELECT DISTINCT id_user, lower(trim(ds_email, ' ')) AS email, fk_company_id FROM ops_dim_user),
per_email AS (
    SELECT email, count(DISTINCT id_user) FILTER (WHERE fk_company_id IS NOT NULL AND fk_company_id <> -1) AS referrers
    FROM users WHERE email IS NOT NULL GROUP BY 1
),
r AS (
    SELECT a.sk_applicantdetail, a.ds_driver_invitation_code AS code_raw,
           lower(trim(a.ds_driver_invitation_code, ' ')) AS code, d.applicant_id, pe.referrers,
           EXISTS (SELECT 1 FROM users u WHERE u.id_user = d.applicant_id
                   AND u.email = lower(trim(a.ds_driver_invitation_code, ' '))) AS is_self
    FROM apps a
    LEFT JOIN drv d ON d.sk_applicantdetail = a.sk_applicantdetail
    LEFT JOIN per_email pe ON pe.email = lower(trim(a.ds_driver_invitation_code, ' '))
)
SELECT sk_applicantdetail, applicant_id,
       CASE WHEN code_raw IS NULL THEN 'missing'
            WHEN code = '' THEN 'blank'
            WHEN applicant_id IS NOT NULL AND is_self THEN 'self'
            WHEN referrers IS NULL THEN 'unknown'
            WHEN referrers = 0 THEN 'not_driver'
            ELSE 'valid' END AS outcome,
       CAST(coalesce(referrers, 0) AS BIGINT) AS referrers
FROM r
