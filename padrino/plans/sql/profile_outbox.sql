-- One JSON attribute document per referrer and per applicant.
SELECT 'referrer' AS audience, external_id AS recipient, CAST(json_object('external_id', external_id, 'referrals_name_str', referrals_name_str, 'referrals_email_str', referrals_email_str, 'referrals_dateline_str', referrals_dateline_str, 'referrals_required_do_str', referrals_required_do_str, 'referrals_state_str', referrals_state_str, 'referrals_actual_do_str', referrals_actual_do_str, 'referrals_updated_at_local_str', referrals_updated_at_local_str, 'referrals_conditions_week_num_str', referrals_conditions_week_num_str, 'referrals_conditions_godfather_amount_str', referrals_conditions_godfather_amount_str, 'referrals_conditions_applicant_amount_str', referrals_conditions_applicant_amount_str) AS VARCHAR) AS payload FROM ${referrer_profiles}
UNION ALL
SELECT 'applicant' AS audience, external_id AS recipient, CAST(json_object('external_id', external_id, 'referrals_gf_name_str', referrals_gf_name_str, 'referrals_gf_email_str', referrals_gf_email_str, 'referrals_gf_dateline_str', referrals_gf_dateline_str, 'referrals_gf_required_do_str', referrals_gf_required_do_str, 'referrals_gf_state_str', referrals_gf_state_str, 'referrals_gf_actual_do_str', referrals_gf_actual_do_str, 'referrals_gf_updated_at_local_str', referrals_gf_updated_at_local_str, 'referrals_gf_conditions_week_num_str', referrals_gf_conditions_week_num_str, 'referrals_gf_conditions_godfather_amount_str', referrals_gf_conditions_godfather_amount_str, 'referrals_gf_conditions_applicant_amount_str', referrals_gf_conditions_applicant_amount_str) AS VARCHAR) AS payload FROM ${applicant_profiles}
