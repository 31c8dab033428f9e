"""Every runnable query by name, for the command line and the test suite.

Each entry is a function ``(spark, base_dir) -> DataFrame`` using the
production defaults of its parameters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from padrino.plans import core, graph, handover, jobs, models, reports, sketches, streams

Query = Callable[[SparkSession, str], DataFrame]

CATALOG: dict[str, Query] = {
    # terms and enrolment
    "current_terms": core.current_terms,
    "current_terms_with_ties": core.current_terms_with_ties,
    "terms_validity_intervals": core.terms_validity_intervals,
    "attribute_referrals": core.attribute_referrals,
    "enrolment_candidates": core.enrolment_candidates,
    "enrol_participants": core.enrol_participants,
    "enrolment_summary": core.enrolment_summary,
    "participant_cohort": core.participant_cohort,
    "active_cohort": core.active_cohort,
    "cohort_outbox": core.cohort_outbox,
    "run_summary": core.run_summary,
    # refresh
    "region_zones": core.region_zones,
    "stage_journeys": core.stage_journeys,
    "flag_strange_alerts": core.flag_strange_alerts,
    "flag_strange_pricing": core.flag_strange_pricing,
    "journey_progress": core.journey_progress,
    "refresh_participants": core.refresh_participants,
    "refresh_participants_age_idle": core.refresh_participants_age_idle,
    "referrer_profiles": core.referrer_profiles,
    "referrer_profiles_iso": core.referrer_profiles_iso,
    "applicant_profiles": core.applicant_profiles,
    "applicant_profiles_iso": core.applicant_profiles_iso,
    "profile_outbox": core.profile_outbox,
    # payment
    "bonus_requests": core.bonus_requests,
    "append_ledger": core.append_ledger,
    "mark_paid": core.mark_paid,
    "campaign_outbox": core.campaign_outbox,
    # jobs
    "enrol_job": jobs.enrol_job,
    "refresh_job": jobs.refresh_job,
    "refresh_staged_job": jobs.refresh_staged_job,
    "pay_job": jobs.pay_job,
    "catch_up_job": jobs.catch_up_job,
    "repair_payments_job": jobs.repair_payments_job,
    "profile_sync_job": handover.profile_sync_job,
    "ledger_sync_job": handover.ledger_sync_job,
    "bonus_recheck_job": handover.bonus_recheck_job,
    "rebuild_participants_job": handover.rebuild_participants_job,
    # reports
    "referral_funnel": reports.referral_funnel,
    "bonus_cost_by_region": reports.bonus_cost_by_region,
    "referrer_leaderboard": reports.referrer_leaderboard,
    "driver_daily_dropoffs": reports.driver_daily_dropoffs,
    "time_to_goal": reports.time_to_goal,
    "strange_rate_by_agency": reports.strange_rate_by_agency,
    "cohort_weekly_activity": reports.cohort_weekly_activity,
    "frozen_terms_audit": reports.frozen_terms_audit,
    "pending_payments": reports.pending_payments,
    "deadline_reminders": reports.deadline_reminders,
    "state_distribution": reports.state_distribution,
    "state_transitions": reports.state_transitions,
    "ledger_sync_backlog": reports.ledger_sync_backlog,
    "payee_statement": reports.payee_statement,
    "double_payment_audit": reports.double_payment_audit,
    "duplicate_participants": reports.duplicate_participants,
    "reciprocal_referrals": reports.reciprocal_referrals,
    # data quality
    "shared_email_users": reports.shared_email_users,
    "invitation_code_resolution": reports.invitation_code_resolution,
    "referral_rejection_summary": reports.referral_rejection_summary,
    "first_dropoff_per_driver": reports.first_dropoff_per_driver,
    "first_dropoff_drift": reports.first_dropoff_drift,
    "journey_local_times": reports.journey_local_times,
    "clean_journeys": reports.clean_journeys,
    "journey_validation": reports.journey_validation,
    "region_zone_validation": reports.region_zone_validation,
    "config_validation": reports.config_validation,
    "participants_validation": reports.participants_validation,
    "ledger_validation": reports.ledger_validation,
    "ledger_reconciliation": reports.ledger_reconciliation,
    "bonus_liability": reports.bonus_liability,
    "terms_what_if": reports.terms_what_if,
    "referral_uplift": reports.referral_uplift,
    "acquisition_cost": reports.acquisition_cost,
    "unenrolled_referrals": reports.unenrolled_referrals,
    # approximate statistics, graph and models
    "approx_distinct_drivers_by_region_day": sketches.approx_distinct_drivers_by_region_day,
    "approx_dropoff_quantiles": sketches.approx_dropoff_quantiles,
    "approx_heavy_referrers": sketches.approx_heavy_referrers,
    "referral_tree_metrics": graph.referral_tree_metrics,
    "achievement_propensity": models.achievement_propensity,
    "dropoff_forecast": models.dropoff_forecast,
    "referral_fraud_score": models.referral_fraud_score,
    "referrer_segments": models.referrer_segments,
    # streaming
    "streaming_progress": streams.streaming_progress,
    "streaming_first_dropoffs": streams.streaming_first_dropoffs,
    "streaming_goal_reached": streams.streaming_goal_reached,
    "streaming_late_arrivals": streams.streaming_late_arrivals,
    "streaming_ledger_dedup": streams.streaming_ledger_dedup,
    "streaming_region_dropoffs_hourly": streams.streaming_region_dropoffs_hourly,
}
