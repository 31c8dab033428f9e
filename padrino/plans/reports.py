"""Runnable report and data-quality plans: ``(spark, base_dir, **params) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padrino import DEFAULT_AS_OF
from padrino.operators import bonuses, effect, enrolment, progress, quality, reports, terms
from padrino.plans.state import current_tables, open_state


def referral_funnel(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Enrolled, per-state and paid applicants per region and cohort week."""
    return reports.referral_funnel(current_tables(spark, base_dir, state_dir).referral_participants)


def bonus_cost_by_region(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Ledger cost per region, currency and accounting date."""
    return reports.bonus_cost_by_region(current_tables(spark, base_dir, state_dir).referral_bonus_request)


def referrer_leaderboard(spark: SparkSession, base_dir: str, top: int = 10, state_dir: str | None = None) -> DataFrame:
    """Top referrers per region by successful referrals."""
    return reports.referrer_leaderboard(current_tables(spark, base_dir, state_dir).referral_participants, top)


def driver_daily_dropoffs(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Completed and strange journeys per driver and local day."""
    return reports.driver_daily_dropoffs(current_tables(spark, base_dir, state_dir))


def time_to_goal(spark: SparkSession, base_dir: str, rule: str = "alerts", state_dir: str | None = None) -> DataFrame:
    """Local moment each participant met its goal and the days it took."""
    return reports.time_to_goal(current_tables(spark, base_dir, state_dir), rule=rule)


def strange_rate_by_agency(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Share of strange completed journeys per agency."""
    return reports.strange_rate_by_agency(current_tables(spark, base_dir, state_dir))


def cohort_weekly_activity(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Weekly retention of enrolled applicants."""
    return reports.cohort_weekly_activity(current_tables(spark, base_dir, state_dir))


def frozen_terms_audit(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Participants whose frozen terms differ from the version in force at enrolment."""
    t = current_tables(spark, base_dir, state_dir)
    return reports.frozen_terms_audit(t.referral_participants, terms.terms_validity_intervals(t.referral_region_config))


def pending_payments(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                     state_dir: str | None = None) -> DataFrame:
    """Achieved, unpaid bonuses and days left before they age out."""
    return reports.pending_payments(current_tables(spark, base_dir, state_dir).referral_participants, as_of)


def deadline_reminders(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, hours: int = 48,
                       state_dir: str | None = None) -> DataFrame:
    """On-time participants short of goal whose deadline is near."""
    return reports.deadline_reminders(current_tables(spark, base_dir, state_dir).referral_participants, as_of, hours)


def state_distribution(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Rows and applicants per region and state."""
    return reports.state_distribution(current_tables(spark, base_dir, state_dir).referral_participants)


def state_transitions(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, rule: str = "alerts",
                      state_dir: str | None = None) -> DataFrame:
    """Rows moving from each state to each other state in one refresh."""
    t = current_tables(spark, base_dir, state_dir)
    before = t.referral_participants.withColumn("old_state", F.col("state"))
    prog = progress.journey_progress(t, rule=rule)
    after = progress.refresh_participants(before, prog, as_of, carry=["old_state"])
    return reports.state_transitions(after)


def payee_statement(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Ledger legs and amounts per payee, currency and accounting month."""
    return reports.payee_statement(current_tables(spark, base_dir, state_dir).referral_bonus_request)


def ledger_sync_backlog(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Ledger legs not yet synchronised downstream."""
    return reports.ledger_sync_backlog(current_tables(spark, base_dir, state_dir).referral_bonus_request)


def double_payment_audit(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Bonus ids paid more than once and the amount overpaid."""
    return reports.double_payment_audit(current_tables(spark, base_dir, state_dir).referral_bonus_request)


def duplicate_participants(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Applicants enrolled more than once."""
    return reports.duplicate_participants(current_tables(spark, base_dir, state_dir).referral_participants)


def reciprocal_referrals(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Pairs of users who referred each other."""
    return reports.reciprocal_referrals(current_tables(spark, base_dir, state_dir).referral_participants)


def shared_email_users(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Normalised e-mails shared by several users."""
    return quality.shared_email_users(current_tables(spark, base_dir, state_dir).ops_dim_user)


def invitation_code_resolution(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Outcome of every application's invitation code."""
    return quality.invitation_code_resolution(current_tables(spark, base_dir, state_dir))


def referral_rejection_summary(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Applications per invitation-code outcome and how many became drivers."""
    return quality.referral_rejection_summary(current_tables(spark, base_dir, state_dir))


def first_dropoff_per_driver(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Each driver's first completed journey, recomputed from the facts."""
    return quality.first_dropoff_per_driver(current_tables(spark, base_dir, state_dir))


def first_dropoff_drift(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Drivers where the upstream first drop-off disagrees with the facts."""
    return quality.first_dropoff_drift(current_tables(spark, base_dir, state_dir))


def journey_local_times(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Journey starts in local time, checked against the stored local date."""
    return quality.journey_local_times(current_tables(spark, base_dir, state_dir))


def clean_journeys(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """One row per journey whose copies agree, written as a table partitioned by local date.

    The result is materialised once before the range-partitioned write, so
    sampling the range bounds does not recompute it.
    """
    st = open_state(spark, base_dir, state_dir)
    clean = st.write_table("journeys_agreeing", quality.clean_journeys(st.tables))
    return st.replace_staged("journeys_clean", clean, ["dt_start_local_at"], ["fk_driver_id"])


def journey_validation(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Journeys failing an ingest check, with the first failure.

    Failing journeys go to a quarantine table; the journeys passing every
    check are written, one row per ``sk_journey``, as the validated table.
    The copy statistics and the agreeing rows are materialised once and
    reused by both outputs.
    """
    st = open_state(spark, base_dir, state_dir)
    stats = st.write_table("journey_copy_stats", quality.journey_copy_stats(st.tables))
    clean = st.write_table("journeys_agreeing", quality.clean_journeys(st.tables, stats))
    failing = st.quarantine("journeys", quality.journey_validation(st.tables, stats, clean))
    passing = clean.join(failing.select("sk_journey"), "sk_journey", "left_anti")
    st.replace_staged("journeys_validated", passing, ["dt_start_local_at"], ["fk_driver_id"])
    return failing


def region_zone_validation(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Regions with a missing or unknown time zone."""
    return quality.region_zone_validation(current_tables(spark, base_dir, state_dir))


def config_validation(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Configuration rows that make current terms ambiguous or wrong."""
    t = current_tables(spark, base_dir, state_dir)
    return quality.config_validation(t.referral_region_config, t.ops_dim_region)


def participants_validation(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Participant rows breaking a basic rule, written to a quarantine table; valid rows go on unchanged."""
    st = open_state(spark, base_dir, state_dir)
    participants, _ = st.current_participants()
    checked = quality.participants_validation(participants, keep_valid=True)
    checked = st.write_table("participants_checked", checked)
    st.replace_staged("participants_valid", checked.filter(F.col("reason").isNull()).drop("reason"))
    return st.quarantine("participants", checked.filter(F.col("reason").isNotNull()))


def ledger_validation(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Ledger rows breaking a declared constraint, written to a quarantine table."""
    st = open_state(spark, base_dir, state_dir)
    return st.quarantine("ledger", quality.ledger_validation(st.ledger.read()))


def ledger_reconciliation(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Pairs whose paid stamps and ledger rows disagree."""
    t = current_tables(spark, base_dir, state_dir)
    return quality.ledger_reconciliation(t.referral_participants, t.referral_bonus_request)


def bonus_liability(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Unpaid bonus legs per region and currency: due, possible, lost or forfeited."""
    t = current_tables(spark, base_dir, state_dir)
    return bonuses.bonus_liability(t.referral_participants, t.referral_bonus_request)


def terms_what_if(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, weeks: tuple[int, ...] = (1, 2, 3, 4),
                  goals: tuple[int, ...] = (5, 10, 15, 20, 25), state_dir: str | None = None) -> DataFrame:
    """Applicants who would have met other goals in other time limits, per region."""
    return effect.terms_what_if(current_tables(spark, base_dir, state_dir), as_of, weeks, goals)


def acquisition_cost(spark: SparkSession, base_dir: str, rule: str = "alerts", state_dir: str | None = None) -> DataFrame:
    """Bonus cost per drop-off of referred drivers, per region, cohort week and currency."""
    return effect.acquisition_cost(current_tables(spark, base_dir, state_dir), rule)


def referral_uplift(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Early activity and retention of referred and of other drivers, per region and cohort week."""
    return effect.referral_uplift(current_tables(spark, base_dir, state_dir))


def unenrolled_referrals(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, state_dir: str | None = None) -> DataFrame:
    """Applicants with a valid invitation code who are not in the programme, with the reason."""
    t = current_tables(spark, base_dir, state_dir)
    referrals = enrolment.attribute_referrals(t, enrolment.lookback_filter(as_of))
    candidates = enrolment.enrolment_candidates(referrals, terms.current_terms(t.referral_region_config, as_of), as_of)
    return effect.unenrolled_referrals(t, candidates, as_of)
