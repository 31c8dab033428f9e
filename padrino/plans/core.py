"""Runnable plans of the three daily jobs' building blocks.

Every function takes ``(spark, base_dir)`` -- the folder holding the
programme's tables -- plus keyword parameters with production defaults, and
returns a lazy DataFrame.  ``as_of`` is the run clock in UTC.  With ``state_dir`` they read the
participants and the ledger as the jobs left them there.  ``base_dir`` may also be a ``Tables``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from padrino import DEFAULT_AS_OF
from padrino.operators import bonuses, enrolment, outbox, profiles, progress, terms
from padrino.plans.state import current_tables, open_state, run_label
from padrino.sources import schemas
from padrino.sources.tables import Tables

DEFAULT_CAMPAIGNS = {
    "enrol_campaign": "referral-enrolment",
    "referrer_bonus_campaign": "referral-bonus-referrer",
    "applicant_bonus_campaign": "referral-bonus-applicant",
}


# Terms -------------------------------------------------------------------------------

def current_terms(spark: SparkSession, base_dir: str, as_of=None, state_dir: str | None = None) -> DataFrame:
    """Newest configuration version per region (one row, deterministic tie-break)."""
    return terms.current_terms(current_tables(spark, base_dir, state_dir).referral_region_config, as_of)


def current_terms_with_ties(spark: SparkSession, base_dir: str, as_of=None, state_dir: str | None = None) -> DataFrame:
    """Every configuration row tied for the newest stamp of its region."""
    return terms.current_terms(current_tables(spark, base_dir, state_dir).referral_region_config, as_of, keep_ties=True)


def terms_validity_intervals(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Configuration versions as validity intervals per region."""
    return terms.terms_validity_intervals(current_tables(spark, base_dir, state_dir).referral_region_config)


# Enrolment ---------------------------------------------------------------------------

def attribute_referrals(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every driver's first drop-off with its applicant and valid referrers."""
    return enrolment.attribute_referrals(current_tables(spark, base_dir, state_dir))


def _candidates(t: Tables, as_of, lookback_days: int = 5) -> DataFrame:
    referrals = enrolment.attribute_referrals(t, enrolment.lookback_filter(as_of, lookback_days))
    current = terms.current_terms(t.referral_region_config, as_of)
    return enrolment.enrolment_candidates(referrals, current, as_of, lookback_days)


def enrolment_candidates(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, lookback_days: int = 5,
                         state_dir: str | None = None) -> DataFrame:
    """Recent valid referrals as participant rows with deadline and frozen terms."""
    return _candidates(current_tables(spark, base_dir, state_dir), as_of, lookback_days)


def enrol_participants(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                       state_dir: str | None = None) -> DataFrame:
    """The participant snapshot after enrolment: stored rows plus unseen applicants.

    Written as the next snapshot version under ``state_dir`` (never over the
    version read) and returned as committed.
    """
    st = open_state(spark, base_dir, state_dir)
    participants, version = st.current_participants()
    appended = enrolment.new_participants(participants, _candidates(st.tables, as_of))
    new_version = st.participants.write_next(enrolment.enrol(participants, appended), version)
    return st.participants.read(new_version)


def enrolment_summary(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                      state_dir: str | None = None) -> DataFrame:
    """Per region with terms: applicants appended and candidates skipped."""
    t = current_tables(spark, base_dir, state_dir)
    cands = _candidates(t, as_of)
    appended = enrolment.new_participants(t.referral_participants, cands)
    current = terms.current_terms(t.referral_region_config, as_of)
    return enrolment.enrolment_summary(current, t.referral_participants, cands, appended)


def participant_cohort(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Distinct applicant ids ever enrolled."""
    return enrolment.participant_cohort(current_tables(spark, base_dir, state_dir).referral_participants)


def active_cohort(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Distinct applicant ids of participants not yet obsolete."""
    return enrolment.participant_cohort(current_tables(spark, base_dir, state_dir).referral_participants, active_only=True)


def cohort_outbox(spark: SparkSession, base_dir: str, bucket_size: int = 10_000,
                  state_dir: str | None = None) -> DataFrame:
    """The all-time cohort as sorted, bounded JSON id arrays."""
    return outbox.cohort_outbox(participant_cohort(spark, base_dir, state_dir), bucket_size)


# Refresh -----------------------------------------------------------------------------

def region_zones(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Region to time-zone lookup, copied as stored; replaces the staged region table."""
    st = open_state(spark, base_dir, state_dir)
    zones = st.tables.ops_dim_region.selectExpr("id_region AS region_id", "ds_time_zone AS time_zone").distinct()
    return st.replace_staged("regions", zones)


def stage_journeys(spark: SparkSession, base_dir: str, states: list[str] | None = None,
                   state_dir: str | None = None) -> DataFrame:
    """Completed journeys of the chosen participants; replaces the staged journeys table."""
    st = open_state(spark, base_dir, state_dir)
    participants, _ = st.current_participants()
    return st.replace_staged("journeys", progress.stage_journeys(st.tables, participants, states=states))


def flag_strange_alerts(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Journeys flagged strange by the alert rule."""
    return progress.flag_strange(current_tables(spark, base_dir, state_dir).ops_fac_journeytotals, "alerts")


def flag_strange_pricing(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Journeys flagged strange by the pricing rule."""
    return progress.flag_strange(current_tables(spark, base_dir, state_dir).ops_fac_journeytotals, "pricing")


def journey_progress(spark: SparkSession, base_dir: str, rule: str = "alerts",
                     state_dir: str | None = None) -> DataFrame:
    """Gross, strange and net drop-offs before each open participant's deadline."""
    return progress.journey_progress(current_tables(spark, base_dir, state_dir), rule=rule)


def refresh_participants(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, rule: str = "alerts",
                         age_idle: bool = False, state_dir: str | None = None) -> DataFrame:
    """The participant snapshot after one refresh."""
    t = current_tables(spark, base_dir, state_dir)
    prog = progress.journey_progress(t, rule=rule)
    return progress.refresh_participants(t.referral_participants, prog, as_of, age_idle=age_idle)


def refresh_participants_age_idle(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                                  rule: str = "alerts", state_dir: str | None = None) -> DataFrame:
    """Refresh in which open participants without counted journeys still age."""
    return refresh_participants(spark, base_dir, as_of, rule, age_idle=True, state_dir=state_dir)


def referrer_profiles(spark: SparkSession, base_dir: str, style: str = "dmy",
                      state_dir: str | None = None) -> DataFrame:
    """Ten aligned lists per referrer (day-first dates)."""
    return profiles.referrer_profiles(current_tables(spark, base_dir, state_dir).referral_participants, style)


def referrer_profiles_iso(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Referrer profiles with ISO date-times."""
    return referrer_profiles(spark, base_dir, "iso", state_dir)


def applicant_profiles(spark: SparkSession, base_dir: str, style: str = "dmy",
                       state_dir: str | None = None) -> DataFrame:
    """Ten aligned lists per applicant (day-first dates)."""
    return profiles.applicant_profiles(current_tables(spark, base_dir, state_dir).referral_participants, style)


def applicant_profiles_iso(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Applicant profiles with ISO date-times."""
    return applicant_profiles(spark, base_dir, "iso", state_dir)


def profile_outbox(spark: SparkSession, base_dir: str, style: str = "dmy", state_dir: str | None = None) -> DataFrame:
    """One JSON attribute document per referrer and per applicant."""
    p = current_tables(spark, base_dir, state_dir).referral_participants
    return outbox.profile_outbox(profiles.referrer_profiles(p, style), profiles.applicant_profiles(p, style))


# Payment -----------------------------------------------------------------------------

def bonus_requests(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, state_dir: str | None = None) -> DataFrame:
    """Payable legs of achieved, unpaid participants."""
    return bonuses.bonus_requests(current_tables(spark, base_dir, state_dir).referral_participants, as_of)


def _append_new_legs(st, participants, as_of) -> None:
    ledger = st.ledger.read()
    requests = bonuses.bonus_requests(participants, as_of)
    new_rows = bonuses.number_ledger_rows(ledger, bonuses.new_ledger_rows(ledger, requests))
    st.ledger.append(new_rows, f"pay-{run_label(as_of)}")


def append_ledger(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, state_dir: str | None = None) -> DataFrame:
    """The ledger after one payment run: stored rows untouched, new legs appended once."""
    st = open_state(spark, base_dir, state_dir)
    participants, _ = st.current_participants()
    _append_new_legs(st, participants, as_of)
    return st.ledger.read()


def mark_paid(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, state_dir: str | None = None) -> DataFrame:
    """Participants stamped with their bonus id once all their legs are in the ledger.

    The ledger append commits first; the stamped snapshot is written after it,
    from the ledger as committed.
    """
    st = open_state(spark, base_dir, state_dir)
    participants, version = st.current_participants()
    _append_new_legs(st, participants, as_of)
    stamped = bonuses.mark_paid(participants, st.ledger.read(), as_of)
    return st.participants.read(st.participants.write_next(stamped, version))


def campaign_outbox(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, state_dir: str | None = None,
                    **campaigns: str) -> DataFrame:
    """Campaign triggers for new enrolments and bonus legs, committed to the outbox."""
    st = open_state(spark, base_dir, state_dir)
    participants, _ = st.current_participants()
    c = {**DEFAULT_CAMPAIGNS, **campaigns}
    rows = outbox.campaign_outbox(
        enrolment.new_participants(participants, _candidates(st.tables, as_of)),
        bonuses.bonus_requests(participants, as_of),
        **c,
    )
    part = st.outbox.append(rows, f"triggers-{run_label(as_of)}")
    return spark.read.schema(schemas.OUTBOX).parquet(f"{st.outbox.root}/{part}")


def run_summary(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, state_dir: str | None = None) -> DataFrame:
    """Active before, new, skipped and payable-leg totals of one run."""
    t = current_tables(spark, base_dir, state_dir)
    p = t.referral_participants
    cands = _candidates(t, as_of)
    return outbox.run_totals(p, cands, enrolment.new_participants(p, cands), bonuses.bonus_requests(p, as_of))
