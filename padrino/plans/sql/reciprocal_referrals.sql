WITH e AS (
    SELECT DISTINCT godfather_id AS src, applicant_id AS dst FROM referral_participants
    WHERE godfather_id IS NOT NULL AND applicant_id IS NOT NULL AND godfather_id <> applicant_id
)
SELECT a.src AS user_a, a.dst AS user_b FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst
