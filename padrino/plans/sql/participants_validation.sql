WITH r AS (
    SELECT *,
           CASE WHEN applicant_id IS NULL OR godfather_id IS NULL OR dateline_dttm IS NULL THEN 'missing_key'
                WHEN state IS NULL OR state NOT IN ('on_time', 'achieved', 'expired', 'clear', 'obsolete') THEN 'bad_state'
                WHEN NOT coalesce(dateline_dttm = first_do_local_dttm + (7 * conditions_week_num + 1) * INTERVAL 1 DAY, false)
                     THEN 'bad_deadline'
                WHEN do_num IS NULL OR do_strange_num IS NULL OR do_num < 0 OR do_strange_num < 0 THEN 'bad_counts'
                WHEN bonus_request_id IS NOT NULL
                     AND NOT coalesce(bonus_request_id = godfather_id || '_' || applicant_id || '_referrer'
                                   OR bonus_request_id = godfather_id || '_' || applicant_id || '_referred', false)
                     THEN 'bad_bonus_id'
           END AS reason
    FROM referral_participants
)
SELECT * FROM r WHERE reason IS NOT NULL
