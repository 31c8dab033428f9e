-- Stored participants plus the rows one enrolment run appends.
SELECT * FROM referral_participants
UNION ALL
SELECT * FROM ${enrol_job}
