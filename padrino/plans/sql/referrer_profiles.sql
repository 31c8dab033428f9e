-- Ten aligned comma-separated lists per referrer over open participant rows (dmy dates).
WITH slots AS (
    SELECT godfather_id AS external_id, created_at_utc, applicant_email, applicant_id, dateline_dttm,
           CASE WHEN state = 'clear' THEN '' ELSE coalesce(applicant_fullname, '') END AS v0,
           CASE WHEN state = 'clear' THEN '' ELSE coalesce(applicant_email, '') END AS v1,
           CASE WHEN state = 'clear' THEN '' ELSE coalesce('''' || strftime(dateline_dttm, '%d/%m/%Y') || '''', '') END AS v2,
           CASE WHEN state = 'clear' THEN '' ELSE coalesce(CAST(conditions_required_do AS VARCHAR), '') END AS v3,
           CASE WHEN state = 'clear' THEN '' ELSE coalesce(state, '') END AS v4,
           CASE WHEN state = 'clear' THEN '' ELSE coalesce(CAST(do_num AS VARCHAR), '') END AS v5,
           CASE WHEN state = 'clear' THEN '' ELSE coalesce('''' || strftime(updated_at_local, '%d/%m/%Y %I:%M') || '''', '') END AS v6,
           CASE WHEN state = 'clear' THEN '' ELSE coalesce(CAST(conditions_week_num AS VARCHAR), '') END AS v7,
           CASE WHEN state = 'clear' THEN '' ELSE coalesce(CAST(conditions_amount_granted_godfather AS VARCHAR), '') END AS v8,
           CASE WHEN state = 'clear' THEN '' ELSE coalesce(CAST(conditions_amount_granted_applicant AS VARCHAR), '') END AS v9
    FROM referral_participants
    WHERE godfather_id IS NOT NULL AND state IS NOT NULL AND state <> 'obsolete'
)
SELECT external_id,
       string_agg(v0, ', ' ORDER BY created_at_utc NULLS LAST, applicant_email NULLS LAST, applicant_id NULLS LAST, dateline_dttm NULLS LAST, v0, v1, v2, v3, v4, v5, v6, v7, v8, v9) AS referrals_name_str,
       string_agg(v1, ', ' ORDER BY created_at_utc NULLS LAST, applicant_email NULLS LAST, applicant_id NULLS LAST, dateline_dttm NULLS LAST, v0, v1, v2, v3, v4, v5, v6, v7, v8, v9) AS referrals_email_str,
       string_agg(v2, ', ' ORDER BY created_at_utc NULLS LAST, applicant_email NULLS LAST, applicant_id NULLS LAST, dateline_dttm NULLS LAST, v0, v1, v2, v3, v4, v5, v6, v7, v8, v9) AS referrals_dateline_str,
       string_agg(v3, ', ' ORDER BY created_at_utc NULLS LAST, applicant_email NULLS LAST, applicant_id NULLS LAST, dateline_dttm NULLS LAST, v0, v1, v2, v3, v4, v5, v6, v7, v8, v9) AS referrals_required_do_str,
       string_agg(v4, ', ' ORDER BY created_at_utc NULLS LAST, applicant_email NULLS LAST, applicant_id NULLS LAST, dateline_dttm NULLS LAST, v0, v1, v2, v3, v4, v5, v6, v7, v8, v9) AS referrals_state_str,
       string_agg(v5, ', ' ORDER BY created_at_utc NULLS LAST, applicant_email NULLS LAST, applicant_id NULLS LAST, dateline_dttm NULLS LAST, v0, v1, v2, v3, v4, v5, v6, v7, v8, v9) AS referrals_actual_do_str,
       string_agg(v6, ', ' ORDER BY created_at_utc NULLS LAST, applicant_email NULLS LAST, applicant_id NULLS LAST, dateline_dttm NULLS LAST, v0, v1, v2, v3, v4, v5, v6, v7, v8, v9) AS referrals_updated_at_local_str,
       string_agg(v7, ', ' ORDER BY created_at_utc NULLS LAST, applicant_email NULLS LAST, applicant_id NULLS LAST, dateline_dttm NULLS LAST, v0, v1, v2, v3, v4, v5, v6, v7, v8, v9) AS referrals_conditions_week_num_str,
       string_agg(v8, ', ' ORDER BY created_at_utc NULLS LAST, applicant_email NULLS LAST, applicant_id NULLS LAST, dateline_dttm NULLS LAST, v0, v1, v2, v3, v4, v5, v6, v7, v8, v9) AS referrals_conditions_godfather_amount_str,
       string_agg(v9, ', ' ORDER BY created_at_utc NULLS LAST, applicant_email NULLS LAST, applicant_id NULLS LAST, dateline_dttm NULLS LAST, v0, v1, v2, v3, v4, v5, v6, v7, v8, v9) AS referrals_conditions_applicant_amount_str
FROM slots GROUP BY external_id
