-- Triggers: one per appended participant (to the referrer) and one per bonus leg (to the payee).
SELECT 'enrolment:' || applicant_id AS dedup_key, 'enrolment' AS kind, 'referral-enrolment' AS campaign_id,
       godfather_id AS recipient,
       CAST(json_object('campaign_id', 'referral-enrolment',
                        'recipients', json_array(json_object('external_user_id', godfather_id))) AS VARCHAR) AS payload
FROM ${enrol_job}
UNION ALL
SELECT referral_bonus_id, 'bonus',
       CASE WHEN type = 'godfather' THEN 'referral-bonus-referrer' ELSE 'referral-bonus-applicant' END,
       driver_id,
       CAST(json_object('campaign_id',
                        CASE WHEN type = 'godfather' THEN 'referral-bonus-referrer' ELSE 'referral-bonus-applicant' END,
                        'recipients', json_array(json_object('external_user_id', driver_id))) AS VARCHAR)
FROM ${bonus_requests}
