-- Participants as daily runs up to the run clock would have enrolled them, refreshed once and stamped from the ledger.
WITH first_ AS (SELECT sk_journey, fk_driver_id, tm_start_local_at FROM ${first_dropoff_per_driver}),
referrals AS (WITH ops_fac_journey_min_do_driver AS (SELECT * FROM first_) SELECT * FROM ${attribute_referrals}),
paid AS (SELECT DISTINCT referral_bonus_id FROM referral_bonus_request),
runs AS (
    SELECT r.*, $AS_OF + (first_do_local_date + k - CAST($AS_OF AS DATE)) * INTERVAL 1 DAY AS run
    FROM referrals r, (VALUES (1), (2), (3), (4)) AS days(k)
    WHERE first_do_local_date + k <= CAST($AS_OF AS DATE)
),
termed AS (
    SELECT u.*, c.* EXCLUDE (region_id)
    FROM runs u JOIN referral_region_config c ON c.region_id = u.first_do_region_id AND c.created_at <= u.run
    QUALIFY row_number() OVER (
        PARTITION BY applicant_id, godfather_id, first_do_journey_id, run
        ORDER BY c.created_at DESC, required_do_num DESC, week_num_limit DESC, amount_granted_godfather DESC,
                 amount_granted_applicant DESC, currency DESC, currency_factor DESC, tax_code DESC) = 1
),
enrolled AS (
    SELECT * FROM termed
    QUALIFY row_number() OVER (
        PARTITION BY applicant_id
        ORDER BY run, (godfather_id || '_' || applicant_id || '_referred' IN (SELECT * FROM paid)
                       OR godfather_id || '_' || applicant_id || '_referrer' IN (SELECT * FROM paid)) DESC,
                 first_do_local_dttm, godfather_id, first_do_journey_id) = 1
),
rebuilt AS (
    SELECT applicant_id, applicant_email, applicant_fullname, first_do_journey_id, first_do_local_dttm,
           first_do_local_dttm + (7 * week_num_limit + 1) * INTERVAL 1 DAY AS dateline_dttm, first_do_region_id, timezone, first_do_agency_id,
           applicant_code, godfather_id, CAST(0 AS BIGINT) AS do_num, 'on_time' AS state, week_num_limit AS conditions_week_num,
           required_do_num AS conditions_required_do, amount_granted_godfather AS conditions_amount_granted_godfather,
           amount_granted_applicant AS conditions_amount_granted_applicant,
           CASE WHEN godfather_id || '_' || applicant_id || '_referred' IN (SELECT * FROM paid) THEN godfather_id || '_' || applicant_id || '_referred'
                WHEN godfather_id || '_' || applicant_id || '_referrer' IN (SELECT * FROM paid) THEN godfather_id || '_' || applicant_id || '_referrer' END AS bonus_request_id,
           run AS created_at_utc, run AS updated_at_utc, CAST(NULL AS TIMESTAMP) AS updated_at_local, CAST(0 AS BIGINT) AS do_strange_num,
           currency, currency_factor, tax_code, godfather_fullname
    FROM enrolled
),
refreshed AS (WITH referral_participants AS (SELECT * FROM rebuilt) SELECT * FROM ${refresh_participants})
SELECT applicant_id, applicant_email, applicant_fullname, first_do_journey_id, first_do_local_dttm, dateline_dttm, first_do_region_id, timezone,
       first_do_agency_id, applicant_code, godfather_id, do_num, state, conditions_week_num, conditions_required_do, conditions_amount_granted_godfather,
       conditions_amount_granted_applicant, bonus_request_id, created_at_utc, updated_at_utc, updated_at_local, do_strange_num, currency, currency_factor,
       tax_code, godfather_fullname
FROM refreshed
