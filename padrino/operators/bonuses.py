"""Payment: payable bonus legs, the append-once ledger and the paid stamp.

A participant pays up to two legs (referrer and applicant).  Both are built
from one scan with ``inline`` over a two-element array instead of two scans
and a union.  New ledger rows are found with an anti-join on the bonus id,
so a rerun after a stop appends only what is missing; participants are
stamped only for legs that are already in the ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from padrino.functions.sequence import with_row_index
from padrino.functions.text import render_template
from padrino.functions.time import as_of_date, as_of_literal
from padrino.sources.schemas import LEDGER_COLUMNS, LEDGER_WRITTEN_COLUMNS, PARTICIPANT_COLUMNS, PAYMENT_COLUMNS

DEFAULT_NOTES = "referral reward; referrer {godfather_id}; applicant {applicant_id}"
DEFAULT_EXPLANATION = "Reward for referral of {applicant_fullname} <{applicant_email}>"

REFERRER_SUFFIX = "_referrer"
APPLICANT_SUFFIX = "_referred"


def leg_id(suffix: str):
    return F.concat(F.col("godfather_id"), F.lit("_"), F.col("applicant_id"), F.lit(suffix))


def pair_id():
    """What both bonus ids of a referrer and an applicant start with."""
    return F.concat(F.col("godfather_id"), F.lit("_"), F.col("applicant_id"))


def ledger_pairs(ledger: DataFrame) -> DataFrame:
    """Per referrer and applicant (``_pair``), which of the two legs are in the ledger.

    One row per pair, so a single join tells both legs of a participant.
    """
    bonus = F.col("referral_bonus_id")
    role = F.when(bonus.endswith(REFERRER_SUFFIX), REFERRER_SUFFIX).when(bonus.endswith(APPLICANT_SUFFIX), APPLICANT_SUFFIX)
    rows = ledger.select(F.substr(bonus, F.lit(1), F.length(bonus) - F.length(role)).alias("_pair"), role.alias("_role"))
    return rows.filter(F.col("_role").isNotNull()).groupBy("_pair").agg(
        F.max(F.col("_role") == REFERRER_SUFFIX).alias("_ref_in"), F.max(F.col("_role") == APPLICANT_SUFFIX).alias("_app_in")
    )


def _with_ledger(participants: DataFrame, ledger: DataFrame) -> DataFrame:
    """Participant rows with ``_ref_in`` and ``_app_in``: whether each leg is in the ledger."""
    joined = participants.withColumn("_pair", pair_id()).join(ledger_pairs(ledger), "_pair", "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(False)) for c in ("_ref_in", "_app_in")})


def _granted(role: str):
    return F.coalesce(F.col(f"conditions_amount_granted_{role}") > 0, F.lit(False))


def unpaid_achievers(participants: DataFrame) -> DataFrame:
    """Rows that may still be paid: achieved and never stamped."""
    return participants.filter((F.col("state") == "achieved") & F.col("bonus_request_id").isNull())


def bonus_requests(participants: DataFrame, as_of, notes: str = DEFAULT_NOTES,
                   explanation: str = DEFAULT_EXPLANATION) -> DataFrame:
    """One payable leg per achieved, unpaid participant and role with a positive amount.

    ``notes`` and ``explanation`` are templates over participant columns
    (``{godfather_id}``, ``{applicant_fullname}``, ...).  The accounting date
    is the day before the run's UTC date.  Exact duplicate participant rows
    give one leg; if two different rows map to the same bonus id the smallest
    leg row wins, so the id stays a key.  A participant without a referrer or an
    applicant id has no bonus id and so gets no leg.
    """
    shaped = participant_legs(unpaid_achievers(participants), as_of, notes, explanation)
    rest = [c for c in shaped.columns if c != "referral_bonus_id"]
    return (
        shaped.groupBy("referral_bonus_id")
        .agg(F.min(F.struct(*[F.col(c) for c in rest])).alias("_leg"))
        .select("referral_bonus_id", *[F.col(f"_leg.{c}").alias(c) for c in rest])
    )


def participant_legs(participants: DataFrame, as_of, notes: str = DEFAULT_NOTES,
                     explanation: str = DEFAULT_EXPLANATION, **carry: Column) -> DataFrame:
    """Every leg with a positive amount of the given rows, whatever their state.

    ``carry`` adds columns computed from the participant row.
    """
    rows = participants.select(
        *PARTICIPANT_COLUMNS,
        *[value.alias(name) for name, value in carry.items()],
        render_template(notes).alias("_notes"),
        render_template(explanation).alias("_explanation"),
    )
    legs = F.array(
        F.struct(
            leg_id(REFERRER_SUFFIX).alias("referral_bonus_id"),
            F.col("godfather_id").alias("driver_id"),
            F.col("conditions_amount_granted_godfather").alias("amount"),
            F.lit("godfather").alias("type"),
        ),
        F.struct(
            leg_id(APPLICANT_SUFFIX).alias("referral_bonus_id"),
            F.col("applicant_id").alias("driver_id"),
            F.col("conditions_amount_granted_applicant").alias("amount"),
            F.lit("applicant").alias("type"),
        ),
    )
    exploded = rows.select("*", F.inline(legs)).filter((F.col("amount") > 0) & F.col("referral_bonus_id").isNotNull())
    return exploded.select(
        "referral_bonus_id",
        F.col("first_do_region_id").alias("region_id"),
        "timezone",
        "driver_id",
        "amount",
        "currency",
        "currency_factor",
        "tax_code",
        F.date_sub(as_of_date(as_of), 1).alias("amount_dated_at"),
        F.col("_notes").alias("notes"),
        F.col("_explanation").alias("explanation"),
        F.lit("referral").alias("category"),
        as_of_literal(as_of).alias("created_at_utc"),
        "applicant_id",
        "type",
        *carry,
    )


def lost_legs(participants: DataFrame, ledger: DataFrame, as_of, notes: str = DEFAULT_NOTES,
              explanation: str = DEFAULT_EXPLANATION) -> DataFrame:
    """Legs that an interrupted payment never wrote: the other leg, or the paid stamp, shows it was due.

    A participant row is settled when it is stamped or one of its legs is in the ledger.  Its
    legs missing there are returned once per bonus id, with the values of the row enrolled first
    (then the one with the earliest deadline).  Legs the next regular payment appends are left to it.
    """
    p = _with_ledger(participants, ledger)
    paid = (_granted("godfather") & F.col("_ref_in")) | (_granted("applicant") & F.col("_app_in"))
    order = {
        "_late": F.col("created_at_utc").isNull(), "_enrolled": F.col("created_at_utc"),
        "_open": F.col("dateline_dttm").isNull(), "_deadline": F.col("dateline_dttm"),
    }
    legs = participant_legs(p.filter(F.col("bonus_request_id").isNotNull() | paid), as_of, notes, explanation,
                            **order, _ref_in=F.col("_ref_in"), _app_in=F.col("_app_in"))
    missing = legs.filter(~F.when(F.col("type") == "godfather", F.col("_ref_in")).otherwise(F.col("_app_in"))).drop("_ref_in", "_app_in")
    regular = bonus_requests(participants, as_of).select("referral_bonus_id")
    rest = [*order, *[c for c in missing.columns if c not in order and c != "referral_bonus_id"]]
    return (
        missing.join(regular, "referral_bonus_id", "left_anti")
        .groupBy("referral_bonus_id")
        .agg(F.min(F.struct(*rest)).alias("_leg"))
        .select("referral_bonus_id", *[F.col(f"_leg.{c}").alias(c) for c in rest if c not in order])
    )


def bonus_liability(participants: DataFrame, ledger: DataFrame) -> DataFrame:
    """Legs that are not in the ledger, by what becomes of them, per region and currency.

    ``lost``: the row is marked paid, yet this leg never was; ``due``: achieved; ``possible``: still
    on time; ``forfeited``: earned, but aged out before it was paid.  Repeated rows count once.
    """
    state, aged = F.col("state"), F.col("state").isin("clear", "obsolete") & (F.col("do_num") >= F.col("conditions_required_do"))
    status = (
        F.when(F.col("bonus_request_id").isNotNull(), "lost")
        .when(state == "achieved", "due")
        .when(state == "on_time", "possible")
        .when(aged, "forfeited")
    )
    legs = F.array(
        F.struct(leg_id(REFERRER_SUFFIX).alias("referral_bonus_id"), F.col("conditions_amount_granted_godfather").alias("amount"), F.col("_ref_in").alias("paid")),
        F.struct(leg_id(APPLICANT_SUFFIX).alias("referral_bonus_id"), F.col("conditions_amount_granted_applicant").alias("amount"), F.col("_app_in").alias("paid")),
    )
    rows = _with_ledger(participants.withColumn("status", status).filter(F.col("status").isNotNull()), ledger)
    return (
        rows.select(F.col("first_do_region_id").alias("region_id"), "currency", "status", F.inline(legs))
        .filter((F.col("amount") > 0) & F.col("referral_bonus_id").isNotNull() & ~F.col("paid"))
        .distinct()
        .groupBy("region_id", "currency", "status")
        .agg(F.count(F.lit(1)).cast("bigint").alias("legs"), F.sum("amount").cast("bigint").alias("amount_minor"))
    )


def recheck_bonuses(participants: DataFrame, ledger: DataFrame, progress: DataFrame) -> DataFrame:
    """What each payee was paid per bonus id beside what today's drop-offs earn, where the two differ.

    ``progress`` counts the drop-offs of participants in any state
    (:func:`padrino.operators.progress.journey_progress` with ``any_state``).  ``action`` is ``recover`` if too
    much was paid, repeated payments included, and ``pay`` if too little.  Bonuses that are not in the
    ledger and that the daily jobs can still pay are left out.  Legs and ledger rows are stacked and
    summed instead of joined, so payments without a participant appear too.
    """
    net = progress.select("applicant_id", "dateline_dttm", F.col("do_net").alias("_net"))
    earned = F.coalesce(F.coalesce("_net", F.lit(0)) >= F.col("conditions_required_do"), F.lit(False))
    payable = F.col("bonus_request_id").isNull() & F.coalesce(F.col("state").isin("on_time", "achieved", "expired"), F.lit(False))
    legs = F.array(*[
        F.struct(leg_id(suffix).alias("referral_bonus_id"), F.col(payee).alias("driver_id"), F.col(f"conditions_amount_granted_{role}").alias("_amount"))
        for suffix, payee, role in ((REFERRER_SUFFIX, "godfather_id", "godfather"), (APPLICANT_SUFFIX, "applicant_id", "applicant"))
    ])
    due = (
        participants.join(net, ["applicant_id", "dateline_dttm"], "left")
        .select("currency", earned.alias("_earned"), payable.alias("_payable"), F.inline(legs))
        .filter((F.col("_amount") > 0) & F.col("referral_bonus_id").isNotNull())
    )
    keys = ["referral_bonus_id", "driver_id", "currency"]
    stacked = due.select(
        *keys, F.when(F.col("_earned"), F.col("_amount")).otherwise(0).cast("bigint").alias("due"), F.lit(0).cast("bigint").alias("paid"), "_payable", F.lit(False).alias("_stored")
    ).unionByName(ledger.select(
        *keys, F.lit(0).cast("bigint").alias("due"), F.coalesce("amount", F.lit(0)).cast("bigint").alias("paid"), F.lit(False).alias("_payable"), F.lit(True).alias("_stored")
    ))
    bonus = Window.partitionBy("referral_bonus_id")
    return (
        stacked.groupBy(*keys)
        .agg(F.max("due").alias("due"), F.sum("paid").alias("paid"), F.max("_payable").alias("_payable"), F.max("_stored").alias("_stored"))
        .withColumns({c: F.max(c).over(bonus) for c in ("_payable", "_stored")})
        .filter((F.col("due") != F.col("paid")) & (F.col("_stored") | ~F.col("_payable")))
        .select(*keys, "due", "paid", F.when(F.col("paid") > F.col("due"), "recover").otherwise("pay").alias("action"))
    )


def stamps_from_ledger(participants: DataFrame, ledger: DataFrame) -> DataFrame:
    """Participants with ``bonus_request_id`` set from the ledger alone: the applicant's leg, else the referrer's, else none."""
    stamp = F.when(F.col("_app_in"), leg_id(APPLICANT_SUFFIX)).when(F.col("_ref_in"), leg_id(REFERRER_SUFFIX))
    return _with_ledger(participants, ledger).select(*[stamp.alias(c) if c == "bonus_request_id" else F.col(c) for c in PARTICIPANT_COLUMNS])


def unsent_payments(ledger: DataFrame, documents: DataFrame) -> DataFrame:
    """The ledger row to hand to the payment store for each bonus id that it has never been given.

    A bonus id with any marked row, or with a payment document, is never sent again.  Of the others the
    first row by creation time, then id, is sent, if its amount is positive.
    """
    marked = F.col("sended_to_couch").isNotNull() | F.col("couchdb_id").isNotNull()
    rest = [c for c in PAYMENT_COLUMNS if c not in ("referral_bonus_id", "created_at_utc", "id")]
    first = F.min(F.struct(F.col("created_at_utc").isNull().alias("_undated"), "created_at_utc", "id", *rest)).alias("_first")
    return (
        ledger.filter(F.col("referral_bonus_id").isNotNull())
        .groupBy("referral_bonus_id")
        .agg(first, F.max(marked).alias("_marked"))
        .filter(~F.col("_marked") & (F.col("_first.amount") > 0))
        .select(*[F.col(c) if c == "referral_bonus_id" else F.col(f"_first.{c}").alias(c) for c in PAYMENT_COLUMNS])
        .join(documents.select("referral_bonus_id").distinct(), "referral_bonus_id", "left_anti")
        .select(*PAYMENT_COLUMNS)
    )


def new_ledger_rows(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Legs whose bonus id is not in the ledger yet (13 written columns)."""
    stored = ledger.select("referral_bonus_id").distinct()
    return requests.join(stored, "referral_bonus_id", "left_anti").select(*LEDGER_WRITTEN_COLUMNS)


def number_ledger_rows(ledger: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Give new rows ids above every stored id, in bonus-id order, with empty sync columns."""
    max_id = ledger.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max")).first()["_max"]
    numbered = with_row_index(new_rows, ["referral_bonus_id"], "id", start=int(max_id) + 1)
    return numbered.select(
        *[
            F.lit(None).cast("string").alias(c) if c in ("sended_to_couch", "couchdb_id") else F.col(c)
            for c in LEDGER_COLUMNS
        ]
    )


def append_ledger(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """The ledger after a run: stored rows untouched plus each new bonus id once."""
    return ledger.select(*LEDGER_COLUMNS).unionByName(number_ledger_rows(ledger, new_ledger_rows(ledger, requests)))


def mark_paid(participants: DataFrame, ledger_after: DataFrame, as_of, any_state: bool = False) -> DataFrame:
    """Stamp achieved rows (or, with ``any_state``, all) whose every payable leg is in the ledger.

    The stamp is the applicant leg's id when there is one, else the referrer
    leg's.  Rows with no positive amount are never stamped.  Only rows that may be
    stamped meet the ledger; the others pass through, preserving the row multiset.
    """
    has_ref, has_app = _granted("godfather"), _granted("applicant")
    achieved = F.lit(True) if any_state else F.coalesce(F.col("state") == "achieved", F.lit(False))
    eligible = achieved & F.col("bonus_request_id").isNull() & (has_ref | has_app)
    rows = participants.select(*PARTICIPANT_COLUMNS)
    stamp = (~has_ref | F.col("_ref_in")) & (~has_app | F.col("_app_in"))
    changes = {
        "bonus_request_id": F.when(stamp, F.when(has_app, leg_id(APPLICANT_SUFFIX)).otherwise(leg_id(REFERRER_SUFFIX))),
        "updated_at_utc": F.when(stamp, as_of_literal(as_of)).otherwise(F.col("updated_at_utc")),
    }
    met = _with_ledger(rows.filter(eligible), ledger_after)
    stamped = met.select(*[changes[c].alias(c) if c in changes else F.col(c) for c in PARTICIPANT_COLUMNS])
    return rows.filter(~eligible).unionByName(stamped)
