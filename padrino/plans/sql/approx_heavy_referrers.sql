-- Normalised invitation codes typed by at least 0.5% of applications with a code (counts are exact).
WITH apps AS (
    SELECT DISTINCT sk_applicantdetail, lower(trim(ds_driver_invitation_code, ' ')) AS code
    FROM lgt_fac_applicantdetail
    WHERE ds_driver_invitation_code IS NOT NULL AND lower(trim(ds_driver_invitation_code, ' ')) <> ''
),
n AS (SELECT count(DISTINCT sk_applicantdetail) AS total FROM apps)
SELECT code, CAST(count(DISTINCT sk_applicantdetail) AS DOUBLE) AS est_applications
FROM apps GROUP BY code
HAVING count(DISTINCT sk_applicantdetail) >= 0.005 * (SELECT total FROM n)
