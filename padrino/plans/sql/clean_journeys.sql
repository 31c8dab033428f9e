SELECT DISTINCT * FROM ops_fac_journey
WHERE sk_journey IN (
    SELECT sk_journey FROM (SELECT DISTINCT * FROM ops_fac_journey) GROUP BY sk_journey HAVING count(*) = 1
)
