"""Enrolment: attribute first drop-offs to referrers and append new participants.

Plan shape (for a daily run): the journey fact is filtered by its local start
date before anything else, so the Parquet scan reads only the look-back days.
The recent first drop-offs are then joined to the small dimensions (broadcast
after a size check), to drivers and users (shuffle joins that adaptive
execution turns into broadcasts when the reduced side is small), and to the
referrer users on the normalised e-mail.  The anti-join against every stored
participant and the per-applicant reduction are hash operations on
``applicant_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padrino.functions.text import full_name, norm_key
from padrino.functions.time import add_days, as_of_date, as_of_literal
from padrino.sources.schemas import PARTICIPANT_COLUMNS, REFERRAL_PARTICIPANTS
from padrino.sources.tables import Tables, bounded_broadcast

REFERRAL_COLUMNS = [
    "applicant_id",
    "applicant_email",
    "applicant_fullname",
    "first_do_journey_id",
    "first_do_local_dttm",
    "first_do_local_date",
    "first_do_region_id",
    "timezone",
    "first_do_agency_id",
    "applicant_code",
    "godfather_id",
    "godfather_fullname",
]


def valid_referrers(users: DataFrame) -> DataFrame:
    """Users who may refer: a known company other than the rider marker -1."""
    return users.filter(F.col("fk_company_id").isNotNull() & (F.col("fk_company_id") != -1)).select(
        norm_key("ds_email").alias("_ref_key"),
        F.col("id_user").alias("godfather_id"),
        full_name("ds_name", "ds_surname").alias("godfather_fullname"),
    )


def attribute_referrals(t: Tables, journey_filter: Column | None = None) -> DataFrame:
    """Each driver's first drop-off with the applicant and every valid referrer.

    ``journey_filter`` restricts the journey fact before the joins (the daily
    run passes its look-back window on ``dt_start_local_at``).  Rows whose
    invitation code is the applicant's own e-mail, or whose referrer is not a
    driver, are rejected; a code matching two users yields two rows.  Exact
    copies in any input collapse in the final ``distinct``, which runs on the
    reduced result rather than on the fact table.
    """
    journeys = t.ops_fac_journey
    if journey_filter is not None:
        journeys = journeys.filter(journey_filter)
    journeys = journeys.select("sk_journey", "id_journey", "fk_agency_id", "fk_region_id", "dt_start_local_at")
    first_do = t.ops_fac_journey_min_do_driver.select("sk_journey", "fk_driver_id", "tm_start_local_at")
    agency = t.dimension("ops_dim_agency").select(
        F.col("sk_agency").alias("fk_agency_id"), F.col("id_agency").alias("first_do_agency_id")
    )
    region = t.dimension("ops_dim_region").select(
        F.col("sk_region").alias("fk_region_id"),
        F.col("id_region").alias("first_do_region_id"),
        F.col("ds_time_zone").alias("timezone"),
    )
    drivers = t.ops_dim_driver.select(
        F.col("sk_driver").alias("fk_driver_id"),
        F.col("id_driver").alias("applicant_id"),
        full_name("ds_name", "ds_surname").alias("applicant_fullname"),
        F.col("fk_applicant_id").alias("sk_applicantdetail"),
    )
    applicant_users = t.ops_dim_user.select(
        F.col("id_user").alias("applicant_id"), norm_key("ds_email").alias("applicant_email")
    )
    applications = t.lgt_fac_applicantdetail.select(
        "sk_applicantdetail", norm_key("ds_driver_invitation_code").alias("applicant_code")
    )
    referrers = valid_referrers(t.ops_dim_user)

    out = (
        first_do.join(journeys, "sk_journey")
        .join(agency, "fk_agency_id")
        .join(region, "fk_region_id")
        .join(drivers, "fk_driver_id")
        .join(applicant_users, "applicant_id")
        .join(applications, "sk_applicantdetail")
        .join(referrers, F.col("applicant_code") == F.col("_ref_key"))
        .filter(F.col("applicant_code") != F.col("applicant_email"))
    )
    return out.select(
        "applicant_id",
        "applicant_email",
        "applicant_fullname",
        F.col("id_journey").alias("first_do_journey_id"),
        F.col("tm_start_local_at").alias("first_do_local_dttm"),
        F.col("dt_start_local_at").alias("first_do_local_date"),
        "first_do_region_id",
        "timezone",
        "first_do_agency_id",
        "applicant_code",
        "godfather_id",
        "godfather_fullname",
    ).distinct()


def lookback_filter(as_of, lookback_days: int = 5) -> Column:
    """Local first drop-off dates strictly between D - lookback and D (D = UTC run date)."""
    d = as_of_date(as_of)
    day = F.col("dt_start_local_at")
    return (day > F.date_sub(d, lookback_days)) & (day < d)


def enrolment_candidates(referrals: DataFrame, terms: DataFrame, as_of, lookback_days: int = 5) -> DataFrame:
    """Recent referrals as complete participant rows with the terms frozen on them.

    ``referrals`` are :func:`attribute_referrals` rows; ``terms`` is
    :func:`padrino.operators.terms.current_terms` for ``as_of`` (one row per
    region, broadcast after a size check).  The deadline keeps the first
    drop-off's time of day: first drop-off + 7 * weeks + 1 days.
    """
    d = as_of_date(as_of)
    recent = referrals.filter(
        (F.col("first_do_local_date") > F.date_sub(d, lookback_days)) & (F.col("first_do_local_date") < d)
    )
    terms = bounded_broadcast(terms.withColumnRenamed("region_id", "first_do_region_id"), 100_000)
    return _as_participants(recent.join(terms, "first_do_region_id"), as_of_literal(as_of))


def _as_participants(referrals_with_terms: DataFrame, now: Column) -> DataFrame:
    """Referrals joined to the terms in force as new participant rows, enrolled at ``now``."""
    return referrals_with_terms.select(
        "applicant_id",
        "applicant_email",
        "applicant_fullname",
        "first_do_journey_id",
        "first_do_local_dttm",
        add_days(F.col("first_do_local_dttm"), F.col("week_num_limit") * 7 + 1).alias("dateline_dttm"),
        "first_do_region_id",
        "timezone",
        "first_do_agency_id",
        "applicant_code",
        "godfather_id",
        F.lit(0).cast("bigint").alias("do_num"),
        F.lit("on_time").alias("state"),
        F.col("week_num_limit").alias("conditions_week_num"),
        F.col("required_do_num").alias("conditions_required_do"),
        F.col("amount_granted_godfather").alias("conditions_amount_granted_godfather"),
        F.col("amount_granted_applicant").alias("conditions_amount_granted_applicant"),
        F.lit(None).cast("string").alias("bonus_request_id"),
        now.alias("created_at_utc"),
        now.alias("updated_at_utc"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at_local"),
        F.lit(0).cast("bigint").alias("do_strange_num"),
        "currency",
        "currency_factor",
        "tax_code",
        "godfather_fullname",
    )


def new_participants(participants: DataFrame, candidates: DataFrame) -> DataFrame:
    """Rows one enrolment run appends: candidates never enrolled, one per applicant.

    Any stored row blocks the applicant, obsolete ones too.  Of an applicant's
    candidate rows the earliest first drop-off wins, then the lowest referrer
    id, then the lowest journey id -- a ``min`` over a struct led by those keys,
    so the reduction is a hash aggregate with map-side combining.
    """
    known = participants.select("applicant_id").filter(F.col("applicant_id").isNotNull()).distinct()
    fresh = candidates.join(known, "applicant_id", "left_anti")
    lead = ["first_do_local_dttm", "godfather_id", "first_do_journey_id"]
    rest = [c for c in PARTICIPANT_COLUMNS if c not in lead and c != "applicant_id"]
    best = F.min(F.struct(*[F.col(c) for c in lead + rest])).alias("_best")
    return fresh.groupBy("applicant_id").agg(best).select(
        *[F.col("applicant_id") if c == "applicant_id" else F.col(f"_best.{c}").alias(c) for c in PARTICIPANT_COLUMNS]
    )


def replayed_enrolments(referrals: DataFrame, intervals: DataFrame, ledger_pairs: DataFrame, as_of,
                        lookback_days: int = 5) -> DataFrame:
    """The rows that daily runs up to ``as_of`` would have enrolled, starting from no participants.

    A run at the clock time of ``as_of`` is taken for each day.  A referral can be enrolled by the
    ``lookback_days - 1`` runs after its first drop-off's date, with the terms in force at that run, so
    the runs are computed from the date instead of being replayed one after the other.  An applicant's
    first possible run enrols it; there, a referrer whose bonus for it (``ledger_pairs``, from
    :func:`padrino.operators.bonuses.ledger_pairs`) is in the ledger goes first, then the order of
    :func:`new_participants` holds.
    """
    run_date = F.explode(F.sequence(F.date_add("first_do_local_date", 1), F.date_add("first_do_local_date", lookback_days - 1)))
    runs = (
        referrals.filter(F.col("first_do_local_date").isNotNull())
        .withColumn("_run_date", run_date)
        .filter(F.col("_run_date") <= as_of_date(as_of))
        .withColumn("_run", add_days(as_of_literal(as_of), F.date_diff("_run_date", as_of_date(as_of))))
    )
    versions = bounded_broadcast(intervals.withColumnRenamed("region_id", "first_do_region_id"), 100_000)
    in_force = (F.col("valid_from") <= F.col("_run")) & (F.col("valid_to").isNull() | (F.col("_run") < F.col("valid_to")))
    candidates = _as_participants(runs.join(versions, "first_do_region_id").filter(in_force), F.col("_run"))
    paid = ledger_pairs.select("_pair", F.lit(False).alias("_unpaid"))
    pair = F.concat("godfather_id", F.lit("_"), "applicant_id")
    ranked = candidates.withColumn("_pair", pair).join(paid, "_pair", "left").withColumn("_unpaid", F.coalesce("_unpaid", F.lit(True)))
    lead = ["created_at_utc", "_unpaid", "first_do_local_dttm", "godfather_id", "first_do_journey_id"]
    rest = [c for c in PARTICIPANT_COLUMNS if c not in lead and c != "applicant_id"]
    return (
        ranked.groupBy("applicant_id")
        .agg(F.min(F.struct(*lead, *rest)).alias("_best"))
        .select(*[F.col("applicant_id") if c == "applicant_id" else F.col(f"_best.{c}").alias(c) for c in PARTICIPANT_COLUMNS])
    )


def enrol(participants: DataFrame, appended: DataFrame) -> DataFrame:
    """The new participant snapshot: every stored row plus the appended rows."""
    cols = REFERRAL_PARTICIPANTS.fieldNames()
    return participants.select(*cols).unionByName(appended.select(*cols))


def skipped_candidates(participants: DataFrame, candidates: DataFrame) -> DataFrame:
    """Distinct (region, applicant) candidate pairs already present in the store."""
    known = participants.select("applicant_id").filter(F.col("applicant_id").isNotNull()).distinct()
    return (
        candidates.select("first_do_region_id", "applicant_id")
        .join(known, "applicant_id", "left_semi")
        .distinct()
    )


def enrolment_summary(terms: DataFrame, participants: DataFrame, candidates: DataFrame,
                      appended: DataFrame) -> DataFrame:
    """Per region with current terms: applicants appended and candidates skipped, zeros included."""
    new_counts = appended.groupBy(F.col("first_do_region_id").alias("region_id")).agg(
        F.count(F.lit(1)).alias("new_participants")
    )
    skipped = (
        skipped_candidates(participants, candidates)
        .groupBy(F.col("first_do_region_id").alias("region_id"))
        .agg(F.count(F.lit(1)).alias("skipped"))
    )
    regions = terms.select("region_id").distinct()
    return (
        regions.join(new_counts, "region_id", "left")
        .join(skipped, "region_id", "left")
        .select(
            "region_id",
            F.coalesce("new_participants", F.lit(0)).cast("bigint").alias("new_participants"),
            F.coalesce("skipped", F.lit(0)).cast("bigint").alias("skipped"),
        )
    )


def participant_cohort(participants: DataFrame, active_only: bool = False) -> DataFrame:
    """Distinct applicant ids ever enrolled, or only those with a non-obsolete row."""
    rows = participants.filter(F.col("applicant_id").isNotNull())
    if active_only:
        rows = rows.filter(F.col("state").isNotNull() & (F.col("state") != "obsolete"))
    return rows.select("applicant_id").distinct()
