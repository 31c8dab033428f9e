-- Run totals: active before, appended, skipped candidates and payable legs.
SELECT
    (SELECT count(DISTINCT applicant_id) FROM referral_participants
      WHERE state IS NOT NULL AND state <> 'obsolete') AS active_before,
    (SELECT count(*) FROM ${enrol_job}) AS new_participants,
    (SELECT count(DISTINCT applicant_id) FROM ${enrolment_candidates}
      WHERE applicant_id IN (SELECT applicant_id FROM referral_participants)) AS skipped,
    (SELECT count(*) FROM ${bonus_requests}) AS bonus_legs
