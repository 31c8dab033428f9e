"""The daily jobs and their repairs, end to end: read, compute, write, in a restart-safe order.

State lives under ``state_dir`` (shared storage): versioned participant
snapshots, the append-only ledger parts, outboxes and staged tables.  The
first run of a deployment starts from the warehouse tables in ``base_dir``;
later runs read the newest committed snapshot.  Each job returns the rows it
changed or appended, read back from what it committed.  What others pick up (cohort, profile documents,
summaries, totals) is published under ``outputs/<name>``, each version with the label of its run.

Write order makes a stop at any point harmless:

* enrol   -- outbox, then the new snapshot.  A rerun recomputes the same
  appended rows from the last committed snapshot; the outbox repeats only
  de-duplication keys the sender drops.
* pay     -- ledger part, outbox, then the stamped snapshot.  A rerun's
  anti-join finds the legs already in the ledger and appends only what is
  missing; participants are stamped only for legs present in the ledger.
* repair  -- as pay, for legs that an interrupted payment never wrote.
* catch up -- the three jobs for each missed day; a finished step is noted in a
  journal and not run again.
* refresh -- a pure function of (snapshot, journeys, as_of); rerunning it
  with the same clock gives the same snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padrino import DEFAULT_AS_OF
from padrino.functions.time import as_of_literal
from padrino.operators import bonuses, enrolment, outbox, profiles, progress, reports, terms
from padrino.plans.core import DEFAULT_CAMPAIGNS
from padrino.plans.state import ProgrammeState, open_state, run_label
from padrino.sources import schemas
from padrino.sources.snapshots import AppendStore


def enrol_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, state_dir: str | None = None,
              lookback_days: int = 5, bucket_size: int = 10_000, **campaigns: str) -> DataFrame:
    """Daily enrolment; returns the participant rows this run appended.

    Writes, in order: the referrer triggers (campaign outbox), the new
    participant snapshot (old rows plus appended rows), the all-time cohort
    upload, the per-region counts and the run totals.
    """
    st = open_state(spark, base_dir, state_dir)
    t = st.tables
    participants, version = st.current_participants()
    referrals = enrolment.attribute_referrals(t, enrolment.lookback_filter(as_of, lookback_days))
    current = terms.current_terms(t.referral_region_config, as_of)
    candidates = st.write_table("candidates", enrolment.enrolment_candidates(referrals, current, as_of, lookback_days))
    appended = st.write_table("appended", enrolment.new_participants(participants, candidates))
    c = {**DEFAULT_CAMPAIGNS, **campaigns}
    empty_requests = spark.createDataFrame([], schemas.BONUS_REQUEST)
    st.outbox.append(outbox.campaign_outbox(appended, empty_requests, **c), f"enrol-{run_label(as_of)}")
    new_version = st.participants.write_next(enrolment.enrol(participants, appended), version)
    snapshot = st.participants.read(new_version)
    # A rerun after a stop appends nothing; its totals still count what this run's clock has enrolled.
    run, mine = f"enrol-{run_label(as_of)}", F.col("created_at_utc").eqNullSafe(as_of_literal(as_of))
    before, enrolled = snapshot.where(~mine), snapshot.where(mine)
    st.publish("cohort", outbox.cohort_outbox(enrolment.participant_cohort(snapshot), bucket_size), run)
    st.publish("enrolment_summary", enrolment.enrolment_summary(current, before, candidates, enrolled), run)
    st.publish("enrolment_totals", outbox.run_totals(before, candidates, enrolled, bonuses.bonus_requests(before, as_of)), run)
    return appended


def refresh_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, rule: str = "alerts",
                state_dir: str | None = None, style: str = "dmy", age_idle: bool = False) -> DataFrame:
    """Daily refresh; returns the new participant snapshot.

    Writes the snapshot as a new version, then one profile document per
    referrer and per applicant.  ``age_idle`` also ages open participants
    that have no counted journey.
    """
    st = open_state(spark, base_dir, state_dir)
    snapshot = refresh_snapshot(st, as_of, rule, age_idle)
    documents = outbox.profile_outbox(profiles.referrer_profiles(snapshot, style), profiles.applicant_profiles(snapshot, style))
    st.publish("profiles", documents, f"refresh-{run_label(as_of)}")
    return snapshot


def refresh_snapshot(st: ProgrammeState, as_of, rule: str = "alerts", age_idle: bool = False) -> DataFrame:
    """Write the refreshed participants as the next snapshot version and read them back."""
    participants, version = st.current_participants()
    prog = progress.journey_progress(st.tables, participants, rule=rule)
    refreshed = progress.refresh_participants(participants, prog, as_of, age_idle=age_idle)
    return st.participants.read(st.participants.write_next(refreshed, version))


def refresh_staged_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, state_dir: str | None = None,
                       style: str = "iso", states: tuple[str, ...] = ("on_time",)) -> DataFrame:
    """Staged refresh (pricing rule): stage zones and journeys, then update on-time rows only."""
    st = open_state(spark, base_dir, state_dir)
    t = st.tables
    participants, version = st.current_participants()
    zones = st.replace_staged(
        "regions", t.ops_dim_region.selectExpr("id_region AS region_id", "ds_time_zone AS time_zone").distinct()
    )
    staged = st.replace_staged("journeys", progress.stage_journeys(t, participants, states=list(states)))
    prog = progress.journey_progress(
        t, participants, rule="pricing", journeys=progress.staged_progress_input(staged, zones, "pricing")
    )
    refreshed = progress.refresh_participants(participants, prog, as_of, states=list(states))
    new_version = st.participants.write_next(refreshed, version)
    snapshot = st.participants.read(new_version)
    documents = outbox.profile_outbox(profiles.referrer_profiles(snapshot, style), profiles.applicant_profiles(snapshot, style))
    st.publish("profiles", documents, f"refresh-{run_label(as_of)}")
    return snapshot


def pay_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, state_dir: str | None = None,
            notes: str = bonuses.DEFAULT_NOTES, explanation: str = bonuses.DEFAULT_EXPLANATION,
            **campaigns: str) -> DataFrame:
    """Daily payment; returns the ledger rows (13 written columns) this run appended.

    Writes, in order: the new ledger part (each bonus id at most once), the
    payee triggers, the stamped participant snapshot and the run totals
    (``bonus_legs`` counts the ledger legs that carry this run's clock).
    """
    st = open_state(spark, base_dir, state_dir)
    participants, version = st.current_participants()
    requests = st.write_table("requests", bonuses.bonus_requests(participants, as_of, notes, explanation))
    ledger = st.ledger.read()
    new_rows = bonuses.number_ledger_rows(ledger, bonuses.new_ledger_rows(ledger, requests))
    part = st.ledger.append(new_rows, f"pay-{run_label(as_of)}")
    appended = spark.read.schema(schemas.REFERRAL_BONUS_REQUEST).parquet(f"{st.ledger.root}/{part}")
    c = {**DEFAULT_CAMPAIGNS, **campaigns}
    empty_enrol = spark.createDataFrame([], schemas.REFERRAL_PARTICIPANTS)
    st.outbox.append(outbox.campaign_outbox(empty_enrol, requests, **c), f"pay-{run_label(as_of)}")
    stamped = bonuses.mark_paid(participants, st.ledger.read(), as_of)
    st.participants.write_next(stamped, version)
    no_candidates = spark.createDataFrame([], schemas.REFERRAL_PARTICIPANTS)
    legs = st.ledger.read().where(F.col("created_at_utc") == as_of_literal(as_of))
    st.publish("payment_totals", outbox.run_totals(participants, no_candidates, no_candidates, legs), f"pay-{run_label(as_of)}")
    return appended.select(*schemas.LEDGER_WRITTEN_COLUMNS)


def repair_payments_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, state_dir: str | None = None,
                        notes: str = bonuses.DEFAULT_NOTES, explanation: str = bonuses.DEFAULT_EXPLANATION,
                        **campaigns: str) -> DataFrame:
    """Settle payments that stopped half-way; returns the ledger rows (13 written columns) this run appended.

    Writes, in order: the lost legs to the ledger, a message to each payee, the stamped participant
    snapshot and the bonus ids paid more than once (``overpaid``).  Messages are made from what this
    run's clock has appended, so a rerun after a stop still sends them, under the same keys.
    """
    st = open_state(spark, base_dir, state_dir)
    run = f"repair-{run_label(as_of)}"
    participants, version = st.current_participants()
    ledger = st.ledger.read()
    lost = st.write_table("lost_legs", bonuses.lost_legs(participants, ledger, as_of, notes, explanation))
    part = st.ledger.append(bonuses.number_ledger_rows(ledger, lost.select(*schemas.LEDGER_WRITTEN_COLUMNS)), run)
    role = F.when(F.col("referral_bonus_id").endswith(bonuses.REFERRER_SUFFIX), "godfather").otherwise("applicant")
    empty_enrol = spark.createDataFrame([], schemas.REFERRAL_PARTICIPANTS)
    messages = outbox.campaign_outbox(empty_enrol, st.ledger.read_label(run).withColumn("type", role), **{**DEFAULT_CAMPAIGNS, **campaigns})
    st.outbox.append(messages, run)
    after = st.ledger.read()
    st.participants.write_next(bonuses.mark_paid(participants, after, as_of, any_state=True), version)
    st.publish("overpaid", reports.double_payment_audit(after), run)
    return spark.read.schema(schemas.REFERRAL_BONUS_REQUEST).parquet(f"{st.ledger.root}/{part}").select(*schemas.LEDGER_WRITTEN_COLUMNS)


STATES = ("on_time", "achieved", "expired", "clear", "obsolete")


def catch_up_job(spark: SparkSession, base_dir: str, first_as_of=DEFAULT_AS_OF, runs: int = 3,
                 state_dir: str | None = None) -> DataFrame:
    """Make up missed daily runs in order; returns one row per run.

    Each day is enrolled, refreshed and paid on the state the day before left.  Finished steps are
    noted in the state folder's journal with the run's row, so calling again after a stop goes on
    with the step that was not finished, and a second call may continue with later days.
    """
    st = open_state(spark, base_dir, state_dir)
    columns = ["enrolled", *STATES, "paid", "legs"]
    journal = AppendStore(spark, f"{st.state_dir}/journal", spark.createDataFrame([], "as_of timestamp_ntz, " + ", ".join(f"{c} bigint" for c in columns)).schema)
    first, clocks = dt.datetime.fromisoformat(str(first_as_of)), []
    for k in range(runs):
        as_of = str(first + dt.timedelta(days=k))
        clocks.append(as_of_literal(as_of))
        run = run_label(as_of)
        if journal.read_label(f"run-{run}") is not None:
            continue
        for step, job in (("enrol", enrol_job), ("refresh", refresh_job), ("pay", pay_job)):
            if journal.read_label(f"{step}-{run}") is None:
                job(spark, st.tables, as_of, state_dir=st.state_dir)
                journal.append(spark.createDataFrame([], journal.schema), f"{step}-{run}")
        journal.append(_run_row(st, as_of, columns), f"run-{run}")
    return journal.read().filter(F.col("as_of").isin(clocks))


def _run_row(st, as_of, columns: list[str]) -> DataFrame:
    """What one day's run did, counted from what it committed, whether in one go or after a stop."""
    snapshot, _ = st.current_participants()
    mine = F.count_if(F.col("created_at_utc").eqNullSafe(as_of_literal(as_of)))
    before = st.tables.referral_participants.agg(mine).first()[0]
    counts = [F.count_if(F.col("state").eqNullSafe(s)).alias(s) for s in STATES]
    legs = st.ledger.read_label(f"pay-{run_label(as_of)}")
    row = snapshot.agg((mine - before).alias("enrolled"), *counts, F.count("bonus_request_id").alias("paid"))
    return row.select(as_of_literal(as_of).alias("as_of"), "*", F.lit(legs.count() if legs else 0).cast("bigint").alias("legs")).select("as_of", *columns)
