-- Participant rows appended by one enrolment run: unseen applicants, best candidate row each.
SELECT applicant_id, applicant_email, applicant_fullname, first_do_journey_id, first_do_local_dttm, dateline_dttm,
       first_do_region_id, timezone, first_do_agency_id, applicant_code, godfather_id, do_num, state,
       conditions_week_num, conditions_required_do, conditions_amount_granted_godfather,
       conditions_amount_granted_applicant, bonus_request_id, created_at_utc, updated_at_utc, updated_at_local,
       do_strange_num, currency, currency_factor, tax_code, godfather_fullname
FROM (
    SELECT c.*, row_number() OVER (
        PARTITION BY c.applicant_id
        ORDER BY c.first_do_local_dttm, c.godfather_id, c.first_do_journey_id) AS rn
    FROM ${enrolment_candidates} c
    WHERE c.applicant_id NOT IN (SELECT applicant_id FROM referral_participants WHERE applicant_id IS NOT NULL)
) WHERE rn = 1
