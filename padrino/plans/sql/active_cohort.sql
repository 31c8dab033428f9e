SELECT DISTINCT applicant_id FROM referral_participants
WHERE applicant_id IS NOT NULL AND state IS NOT NULL AND state <> 'obsolete'
