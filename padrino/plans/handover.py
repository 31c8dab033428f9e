"""Jobs that hand changes to other systems, and jobs that check or rebuild what is stored.

State is kept as in :mod:`padrino.plans.jobs`: versions and parts count once they are committed,
nothing is overwritten, and a rerun after a stop goes on from what was committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padrino import DEFAULT_AS_OF
from padrino.operators import bonuses, enrolment, outbox, profiles, progress, quality, terms
from padrino.plans.jobs import enrol_job, refresh_snapshot
from padrino.plans.state import open_state, run_label
from padrino.sources import schemas
from padrino.sources.snapshots import AppendStore, SnapshotStore


def profile_sync_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, state_dir: str | None = None,
                     rule: str = "alerts", style: str = "dmy") -> DataFrame:
    """Enrol and refresh, then send only the profiles that this changed; returns one row per profile sent.

    The snapshot version that profiles are compared with is noted before anything changes, and the note is
    closed after the documents (``outbox/profiles``) are written.  A run that finds an open note, whatever
    its clock, compares with that version again: a stop may repeat documents but never loses one.
    """
    st = open_state(spark, base_dir, state_dir)
    notes = SnapshotStore(spark, f"{st.state_dir}/profile_sync", spark.createDataFrame([], "version bigint, open boolean").schema)
    last = notes.read().first() if notes.latest() else None
    if last is None or not last.open:
        version = st.participants.latest()
        notes.write_next(spark.createDataFrame([(version, True)], notes.schema), notes.latest())
    else:
        version = last.version
    before = st.tables.referral_participants if version is None else st.participants.read(version)

    enrol_job(spark, st.tables, as_of, state_dir=st.state_dir)
    after = refresh_snapshot(st, as_of, rule)
    touched = st.write_table("touched_people", profiles.touched_people(before, after))
    changes = st.write_table("profile_changes", profiles.changed_profiles(before, after, touched, style))
    documents = AppendStore(spark, f"{st.state_dir}/outbox/profiles", schemas.PROFILE_DOCUMENT)
    documents.append(outbox.changed_profile_outbox(changes), f"profiles-{run_label(as_of)}")
    notes.write_next(spark.createDataFrame([(version, False)], notes.schema), notes.latest())
    return changes


def ledger_sync_job(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Hand ledger rows to the payment store, each bonus id once; returns the rows sent.

    Writes, in order: one payment document per row (``outbox/payments``), the unsent rows that are held
    back (repeats, half-marked rows and amounts that are not positive) and the marks of the sent rows.  A rerun after
    a stop finds the documents already written, does not repeat them, and marks and returns their rows.
    """
    st = open_state(spark, base_dir, state_dir)
    ledger = st.ledger.read()
    store = AppendStore(spark, f"{st.state_dir}/outbox/payments", schemas.PAYMENT_DOCUMENT)
    store.append(outbox.payment_documents(bonuses.unsent_payments(ledger, store.read())), "payments")

    unmarked = ledger.filter(F.col("sended_to_couch").isNull() & F.col("couchdb_id").isNull())
    key = ["id", "referral_bonus_id"]
    sent = st.write_table("sent_payments", unmarked.join(store.read().select(*key), key, "left_semi").select(*schemas.PAYMENT_COLUMNS))
    backlog = ledger.filter(F.col("sended_to_couch").isNull() | F.col("couchdb_id").isNull())
    st.publish("held_payments", backlog.join(sent.select(*key), key, "left_anti"), "ledger-sync")
    marks = sent.select(*key, F.lit("yes").alias("sended_to_couch"), F.md5("referral_bonus_id").alias("couchdb_id"))
    st.ledger.marks.append(marks, "payments")
    return sent


def bonus_recheck_job(spark: SparkSession, base_dir: str, rule: str = "alerts", state_dir: str | None = None) -> DataFrame:
    """Compare the ledger with what today's drop-offs earn; returns bonuses to recover and bonuses to pay.

    The two kinds are also published apart, as ``recoveries`` and ``arrears``.  Ledger and participants stay as they are.
    """
    st = open_state(spark, base_dir, state_dir)
    participants, _ = st.current_participants()
    counted = progress.journey_progress(st.tables, participants, rule=rule, any_state=True)
    found = st.write_table("bonus_recheck", bonuses.recheck_bonuses(participants, st.ledger.read(), counted))
    for name, action in (("recoveries", "recover"), ("arrears", "pay")):
        st.publish(name, found.filter(F.col("action") == action), f"recheck-{rule}")
    return found


def rebuild_participants_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, state_dir: str | None = None) -> DataFrame:
    """Rebuild the participants from journeys, terms and the ledger, as the next snapshot version.

    For use after the stored participants were lost or damaged: they are not read.  First drop-offs are
    recomputed from the journeys, enrolments follow from them and the terms then in force, one refresh gives counts and
    states, and paid stamps come from the ledger.  No message is sent.
    """
    st = open_state(spark, base_dir, state_dir)
    t, ledger = st.tables.copy(), st.ledger.read()
    t.override("ops_fac_journey_min_do_driver", quality.first_dropoff_per_driver(t))
    enrolled = st.write_table("replayed_enrolments", enrolment.replayed_enrolments(
        enrolment.attribute_referrals(t), terms.terms_validity_intervals(t.referral_region_config), bonuses.ledger_pairs(ledger), as_of
    ))
    refreshed = progress.refresh_participants(enrolled, progress.journey_progress(t, enrolled), as_of)
    version = st.participants.write_next(bonuses.stamps_from_ledger(refreshed, ledger), st.participants.latest())
    return st.participants.read(version)
