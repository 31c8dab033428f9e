-- Stamp achieved, unpaid rows whose every positive leg is in the ledger after the run.
WITH ids AS (
    SELECT referral_bonus_id FROM referral_bonus_request
    UNION
    SELECT referral_bonus_id FROM ${pay_job}
),
p AS (
    SELECT r.*,
           coalesce(conditions_amount_granted_godfather > 0, false) AS has_ref,
           coalesce(conditions_amount_granted_applicant > 0, false) AS has_app,
           godfather_id || '_' || applicant_id || '_referrer' AS ref_id,
           godfather_id || '_' || applicant_id || '_referred' AS app_id
    FROM referral_participants r
),
q AS (
    SELECT p.*,
           state = 'achieved' AND bonus_request_id IS NULL AND (has_ref OR has_app)
           AND (NOT has_ref OR ref_id IN (SELECT referral_bonus_id FROM ids))
           AND (NOT has_app OR app_id IN (SELECT referral_bonus_id FROM ids)) AS stamp
    FROM p
)
SELECT applicant_id,
       applicant_email,
       applicant_fullname,
       first_do_journey_id,
       first_do_local_dttm,
       dateline_dttm,
       first_do_region_id,
       timezone,
       first_do_agency_id,
       applicant_code,
       godfather_id,
       do_num,
       state,
       conditions_week_num,
       conditions_required_do,
       conditions_amount_granted_godfather,
       conditions_amount_granted_applicant,
       CASE WHEN stamp THEN CASE WHEN has_app THEN app_id ELSE ref_id END ELSE bonus_request_id END AS bonus_request_id,
       created_at_utc,
       CASE WHEN stamp THEN $AS_OF ELSE updated_at_utc END AS updated_at_utc,
       updated_at_local,
       do_strange_num,
       currency,
       currency_factor,
       tax_code,
       godfather_fullname
FROM q
