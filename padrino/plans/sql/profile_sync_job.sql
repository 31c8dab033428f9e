-- Profiles of referrers and applicants that one enrolment and refresh make new, change or remove.
WITH grown AS (SELECT * FROM referral_participants UNION ALL SELECT * FROM ${enrol_job}),
refreshed AS (WITH referral_participants AS (SELECT * FROM grown) SELECT * FROM ${refresh_participants}),
old_ AS (
    SELECT 'referrer' AS audience, * FROM ${referrer_profiles} UNION ALL SELECT 'applicant', * FROM ${applicant_profiles}
),
new_ AS (
    WITH referral_participants AS (SELECT * FROM refreshed)
    SELECT 'referrer' AS audience, * FROM ${referrer_profiles} UNION ALL SELECT 'applicant', * FROM ${applicant_profiles}
),
o AS (SELECT * FROM old_ AS t(audience, recipient, a, b, c, d, e, f, u, g, h, i)),
n AS (SELECT * FROM new_ AS t(audience, recipient, a, b, c, d, e, f, u, g, h, i))
SELECT audience, recipient, CASE WHEN o.a IS NULL THEN 'new' WHEN n.a IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(n.a, '') AS name, coalesce(n.b, '') AS email, coalesce(n.c, '') AS dateline, coalesce(n.d, '') AS required_do,
       coalesce(n.e, '') AS state, coalesce(n.f, '') AS actual_do, coalesce(n.u, '') AS updated_at_local,
       coalesce(n.g, '') AS conditions_week_num, coalesce(n.h, '') AS conditions_godfather_amount, coalesce(n.i, '') AS conditions_applicant_amount
FROM o FULL JOIN n USING (audience, recipient)
WHERE (o.a, o.b, o.c, o.d, o.e, o.f, o.g, o.h, o.i) IS DISTINCT FROM (n.a, n.b, n.c, n.d, n.e, n.f, n.g, n.h, n.i)
