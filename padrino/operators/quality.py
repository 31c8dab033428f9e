"""Data-quality views: validations, quarantines, reconciliations and fresh recomputations.

Each check returns the failing rows with a reason, so a job can write them to
a quarantine table and let the clean rows continue unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from padrino.functions.text import norm_key
from padrino.functions.time import add_days, known_zone, to_local
from padrino.operators import progress
from padrino.operators.bonuses import APPLICANT_SUFFIX, REFERRER_SUFFIX, leg_id
from padrino.operators.reports import STATES, once_per_journey
from padrino.sources.schemas import OPS_FAC_JOURNEY
from padrino.sources.tables import Tables, bounded_broadcast

JOURNEY_COLUMNS = OPS_FAC_JOURNEY.fieldNames()


def _first_reason(rules: list[tuple]) -> F.Column:
    expr = None
    for cond, reason in rules:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


# Journeys ------------------------------------------------------------------------------

def journey_copy_stats(t: Tables) -> DataFrame:
    """Per sk_journey: its number of rows and whether all of them are identical.

    Rows are compared through two independent 64- and 32-bit hashes of the
    whole row (min equals max for both), so the check is one hash
    aggregation with fixed-width buffers and map-side combining.  Hashes skip
    NULLs, so which columns are NULL is hashed too.
    """
    cols = [F.col(c) for c in JOURNEY_COLUMNS]
    cols += [c.isNull() for c in cols]
    h1, h2 = F.xxhash64(*cols), F.hash(*cols)
    stats = t.ops_fac_journey.groupBy("sk_journey").agg(
        F.count(F.lit(1)).cast("bigint").alias("copies"),
        F.min(h1).alias("_h1_lo"),
        F.max(h1).alias("_h1_hi"),
        F.min(h2).alias("_h2_lo"),
        F.max(h2).alias("_h2_hi"),
    )
    agree = (F.col("_h1_lo") == F.col("_h1_hi")) & (F.col("_h2_lo") == F.col("_h2_hi"))
    return stats.select("sk_journey", "copies", agree.alias("agree"))


def clean_journeys(t: Tables, stats: DataFrame | None = None) -> DataFrame:
    """One row per journey whose copies all agree; conflicting journeys are left out."""
    stats = journey_copy_stats(t) if stats is None else stats
    agreeing = stats.filter(F.col("agree")).select("sk_journey")
    return t.ops_fac_journey.join(agreeing, "sk_journey", "left_semi").distinct().select(*JOURNEY_COLUMNS)


def journey_local_times(t: Tables) -> DataFrame:
    """Each journey's local start in its region's zone, checked against the stored local date."""
    j = once_per_journey(t.ops_fac_journey.select("sk_journey", "fk_region_id", "tm_start_utc_at", "dt_start_local_at"))
    local = to_local(F.col("tm_start_utc_at"), F.col("time_zone"))
    out = j.join(progress.region_zones(t), "fk_region_id", "left").select(
        "sk_journey", local.alias("local_start"), "dt_start_local_at"
    )
    return out.select(
        "sk_journey",
        "local_start",
        F.col("local_start").cast("date").alias("local_date"),
        (F.col("local_start").cast("date") != F.col("dt_start_local_at")).alias("date_mismatch"),
    )


def journey_validation(t: Tables, stats: DataFrame | None = None, clean: DataFrame | None = None) -> DataFrame:
    """Journeys with a problem and the first problem found, with their number of rows.

    ``stats`` and ``clean`` may be passed when the caller has already
    materialised :func:`journey_copy_stats` and :func:`clean_journeys`.
    """
    stats = journey_copy_stats(t) if stats is None else stats
    clean = clean_journeys(t, stats) if clean is None else clean
    conflicting = stats.filter(~F.col("agree")).select(
        "sk_journey", F.lit("conflicting_copies").alias("reason"), "copies"
    )
    drivers = t.ops_dim_driver.select(F.col("sk_driver").alias("fk_driver_id")).distinct().withColumn("_has_d", F.lit(True))
    regions = t.dimension("ops_dim_region").select(
        F.col("sk_region").alias("fk_region_id"), F.lit(True).alias("_has_r"), known_zone("ds_time_zone").alias("_zone")
    )
    agencies = t.dimension("ops_dim_agency").select(F.col("sk_agency").alias("fk_agency_id"), F.lit(True).alias("_has_a"))
    states = t.dimension("ops_dim_end_state").select(
        F.col("sk_end_state").alias("fk_end_state_id"), F.lit(True).alias("_has_e")
    )
    j = (
        clean.join(stats.select("sk_journey", "copies"), "sk_journey")
        .join(drivers, "fk_driver_id", "left")
        .join(regions, "fk_region_id", "left")
        .join(agencies, "fk_agency_id", "left")
        .join(states, "fk_end_state_id", "left")
    )
    local_date = to_local(F.col("tm_start_utc_at"), F.col("_zone")).cast("date")
    reason = _first_reason(
        [
            (F.col("_has_d").isNull(), "unknown_driver"),
            (F.col("_has_r").isNull(), "unknown_region"),
            (F.col("_has_a").isNull(), "unknown_agency"),
            (F.col("_has_e").isNull(), "unknown_end_state"),
            (F.col("dt_start_local_at").isNull(), "null_local_date"),
            (F.col("_zone").isNotNull() & (local_date != F.col("dt_start_local_at")), "local_date_mismatch"),
        ]
    )
    single = j.select("sk_journey", reason.alias("reason"), "copies").filter(F.col("reason").isNotNull())
    return conflicting.unionByName(single)


def first_dropoff_per_driver(t: Tables, journeys: DataFrame | None = None) -> DataFrame:
    """Each driver's first completed journey, recomputed from the facts.

    A journey without a start time counts last.  ``min`` over (start, journey key) is a partial aggregate: every map task
    keeps one row per driver, so a very active driver costs no more than any
    other at the shuffle.
    """
    j = progress.completed_journeys(t, ["sk_journey", "fk_driver_id", "fk_region_id", "tm_start_utc_at", "dt_start_local_at"]) \
        if journeys is None else journeys
    first = j.groupBy("fk_driver_id").agg(
        F.min(F.struct(F.col("tm_start_utc_at").isNull().alias("_none"), "tm_start_utc_at", "sk_journey", "fk_region_id", "dt_start_local_at")).alias("_f")
    )
    return (
        first.select("fk_driver_id", "_f.*")
        .join(progress.region_zones(t), "fk_region_id", "left")
        .select(
            "sk_journey",
            "fk_driver_id",
            to_local(F.col("tm_start_utc_at"), F.col("time_zone")).alias("tm_start_local_at"),
            F.col("dt_start_local_at").alias("first_dropoff_local_date"),
        )
    )


def first_dropoff_drift(t: Tables) -> DataFrame:
    """Drivers where the upstream first-drop-off table and a fresh recomputation disagree."""
    fresh = first_dropoff_per_driver(t).select("fk_driver_id", F.col("sk_journey").alias("fresh_sk_journey"))
    upstream = t.ops_fac_journey_min_do_driver.select("fk_driver_id", F.col("sk_journey").alias("upstream_sk_journey"))
    both = upstream.join(fresh, "fk_driver_id", "full")
    status = _first_reason(
        [
            (F.col("upstream_sk_journey").isNull(), "missing_upstream"),
            (F.col("fresh_sk_journey").isNull(), "not_in_facts"),
            (F.col("upstream_sk_journey") != F.col("fresh_sk_journey"), "different_journey"),
        ]
    )
    return both.select("fk_driver_id", "upstream_sk_journey", "fresh_sk_journey", status.alias("status")).filter(
        F.col("status").isNotNull()
    )


def region_zone_validation(t: Tables) -> DataFrame:
    """Regions whose zone is missing or not an IANA zone id, with their journey counts."""
    reason = _first_reason(
        [
            (F.col("ds_time_zone").isNull(), "null_zone"),
            (known_zone("ds_time_zone").isNull(), "unknown_zone"),
        ]
    )
    bad = t.dimension("ops_dim_region").select("sk_region", "id_region", "ds_time_zone", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )
    journeys = (
        t.ops_fac_journey.join(bad.select(F.col("sk_region").alias("fk_region_id")), "fk_region_id", "left_semi")
        .groupBy("fk_region_id")
        .agg(F.count_distinct("sk_journey").alias("journeys"))
    )
    return bad.join(journeys, bad.sk_region == journeys.fk_region_id, "left").select(
        "id_region", "ds_time_zone", "reason", F.coalesce("journeys", F.lit(0)).cast("bigint").alias("journeys")
    )


# Configuration ----------------------------------------------------------------------------

def config_validation(config: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per (configuration row, issue) that makes current terms ambiguous or wrong."""
    w = Window.partitionBy("region_id")
    newest = F.max("created_at").over(w)
    c = config.withColumn("_newest", newest)
    at_newest = c.filter(F.col("created_at") == F.col("_newest"))
    tie_counts = at_newest.groupBy("region_id").agg(F.count(F.lit(1)).alias("_n_newest"))
    known = regions.select(F.col("id_region").alias("region_id")).distinct().withColumn("_known", F.lit(True))
    c = c.join(tie_counts, "region_id", "left").join(bounded_broadcast(known, 100_000), "region_id", "left")
    bad_terms = (
        (F.col("required_do_num") <= 0)
        | (F.col("week_num_limit") <= 0)
        | (F.col("currency_factor") <= 0)
        | (F.col("amount_granted_godfather") < 0)
        | (F.col("amount_granted_applicant") < 0)
    )
    issues = F.array(
        F.when(F.col("created_at").isNull(), F.lit("null_version")),
        F.when((F.col("created_at") == F.col("_newest")) & (F.col("_n_newest") > 1), F.lit("tied_newest")),
        F.when(F.col("_known").isNull(), F.lit("unknown_region")),
        F.when(F.coalesce(bad_terms, F.lit(False)), F.lit("bad_terms")),
    )
    return (
        c.select("region_id", "created_at", F.explode(issues).alias("issue"))
        .filter(F.col("issue").isNotNull())
    )


# State tables -----------------------------------------------------------------------------

def participants_validation(participants: DataFrame, keep_valid: bool = False) -> DataFrame:
    """Participant rows breaking a basic rule, with the first rule broken.

    With ``keep_valid`` every row is returned and valid rows carry a NULL
    reason, so one pass can route rows to the quarantine and the clean table.
    """
    expected_deadline = add_days(F.col("first_do_local_dttm"), F.col("conditions_week_num") * 7 + 1)
    bonus_ok = (F.col("bonus_request_id") == leg_id(REFERRER_SUFFIX)) | (
        F.col("bonus_request_id") == leg_id(APPLICANT_SUFFIX)
    )
    reason = _first_reason(
        [
            (F.col("applicant_id").isNull() | F.col("godfather_id").isNull() | F.col("dateline_dttm").isNull(), "missing_key"),
            (~F.coalesce(F.col("state").isin(STATES), F.lit(False)), "bad_state"),
            (~F.coalesce(F.col("dateline_dttm") == expected_deadline, F.lit(False)), "bad_deadline"),
            (
                F.col("do_num").isNull() | F.col("do_strange_num").isNull() | (F.col("do_num") < 0) | (F.col("do_strange_num") < 0),
                "bad_counts",
            ),
            (F.col("bonus_request_id").isNotNull() & ~F.coalesce(bonus_ok, F.lit(False)), "bad_bonus_id"),
        ]
    )
    checked = participants.withColumn("reason", reason)
    return checked if keep_valid else checked.filter(F.col("reason").isNotNull())


def ledger_validation(ledger: DataFrame) -> DataFrame:
    """Ledger rows breaking a declared constraint, or repeating an earlier bonus id."""
    required = ["referral_bonus_id", "region_id", "timezone", "driver_id", "currency", "currency_factor",
                "tax_code", "category", "created_at_utc"]
    any_null = None
    for c in required:
        any_null = F.col(c).isNull() if any_null is None else (any_null | F.col(c).isNull())
    w = Window.partitionBy("referral_bonus_id").orderBy(F.asc_nulls_last("created_at_utc"), F.asc_nulls_last("id"))
    l = ledger.withColumn("_rank", F.row_number().over(w))
    reason = _first_reason(
        [
            (any_null, "null_required"),
            (~F.coalesce(F.col("category") == "referral", F.lit(False)), "bad_category"),
            (F.col("amount").isNull() | (F.col("amount") <= 0), "bad_amount"),
            (F.col("_rank") > 1, "repeated_bonus_id"),
        ]
    )
    return l.select("id", "referral_bonus_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def ledger_reconciliation(participants: DataFrame, ledger: DataFrame) -> DataFrame:
    """Pairs whose paid stamps and ledger rows disagree."""
    ids = ledger.select(F.col("referral_bonus_id").alias("_id")).distinct().withColumn("_in", F.lit(True))
    pos_g = F.coalesce(F.col("conditions_amount_granted_godfather") > 0, F.lit(False))
    pos_a = F.coalesce(F.col("conditions_amount_granted_applicant") > 0, F.lit(False))
    pairs = participants.groupBy("applicant_id", "godfather_id").agg(
        F.max(pos_g).alias("_exp_ref"),
        F.max(pos_a).alias("_exp_app"),
        F.count("bonus_request_id").alias("_stamps"),
    )
    stamps = (
        participants.filter(F.col("bonus_request_id").isNotNull())
        .select("applicant_id", "godfather_id", F.col("bonus_request_id").alias("_id"))
        .distinct()
        .join(ids, "_id", "left")
        .groupBy("applicant_id", "godfather_id")
        .agg(F.count_if(F.col("_in").isNull()).alias("_stamp_missing"))
    )
    p = pairs.withColumn("_ref_id", leg_id(REFERRER_SUFFIX)).withColumn("_app_id", leg_id(APPLICANT_SUFFIX))
    p = (
        p.join(ids.select(F.col("_id").alias("_ref_id"), F.col("_in").alias("_ref_in")), "_ref_id", "left")
        .join(ids.select(F.col("_id").alias("_app_id"), F.col("_in").alias("_app_in")), "_app_id", "left")
        .join(stamps, ["applicant_id", "godfather_id"], "left")
    )
    ref_in = F.col("_exp_ref") & F.coalesce(F.col("_ref_in"), F.lit(False))
    app_in = F.col("_exp_app") & F.coalesce(F.col("_app_in"), F.lit(False))
    issue = _first_reason(
        [
            (F.coalesce(F.col("_stamp_missing"), F.lit(0)) > 0, "stamp_not_in_ledger"),
            ((ref_in | app_in) & (F.col("_stamps") == 0), "paid_not_stamped"),
            ((F.col("_stamps") > 0) & ((F.col("_exp_ref") & ~ref_in) | (F.col("_exp_app") & ~app_in)), "missing_leg"),
        ]
    )
    return p.select(
        "applicant_id",
        "godfather_id",
        issue.alias("issue"),
        (ref_in.cast("bigint") + app_in.cast("bigint")).alias("ledger_legs"),
    ).filter(F.col("issue").isNotNull())


# Invitation codes and users ---------------------------------------------------------------

def shared_email_users(users: DataFrame) -> DataFrame:
    """Normalised e-mails held by several users, with how many may refer."""
    valid = F.col("fk_company_id").isNotNull() & (F.col("fk_company_id") != -1)
    u = users.select(norm_key("ds_email").alias("email"), "id_user", valid.alias("_valid")).filter(
        F.col("email").isNotNull() & (F.col("email") != "")
    )
    return (
        u.groupBy("email")
        .agg(
            F.count_distinct("id_user").cast("bigint").alias("users"),
            F.count_distinct(F.when(F.col("_valid"), F.col("id_user"))).cast("bigint").alias("valid_referrers"),
        )
        .filter(F.col("users") > 1)
    )


def invitation_code_resolution(t: Tables) -> DataFrame:
    """Classify every application's invitation code.

    Referrer counts come from a per-e-mail aggregate of the user table, so a
    widely shared address is one row in the join however many applications
    typed it.
    """
    apps = t.lgt_fac_applicantdetail.select("sk_applicantdetail", "ds_driver_invitation_code").distinct()
    app_driver = (
        t.ops_dim_driver.select(F.col("fk_applicant_id").alias("sk_applicantdetail"), F.col("id_driver").alias("applicant_id"))
        .filter(F.col("sk_applicantdetail").isNotNull())
        .distinct()
        .groupBy("sk_applicantdetail")
        .agg(F.min("applicant_id").alias("applicant_id"))
    )
    users = t.ops_dim_user.select("id_user", norm_key("ds_email").alias("_email"), "fk_company_id").distinct()
    own_email = users.groupBy(F.col("id_user").alias("applicant_id")).agg(F.collect_set("_email").alias("_own"))
    valid = F.col("fk_company_id").isNotNull() & (F.col("fk_company_id") != -1)
    per_email = users.filter(F.col("_email").isNotNull()).groupBy(F.col("_email").alias("_code")).agg(
        F.count_distinct(F.when(valid, F.col("id_user"))).alias("referrers")
    )
    j = (
        apps.withColumn("_code", norm_key("ds_driver_invitation_code"))
        .join(app_driver, "sk_applicantdetail", "left")
        .join(own_email, "applicant_id", "left")
        .join(per_email, "_code", "left")
    )
    outcome = _first_reason(
        [
            (F.col("ds_driver_invitation_code").isNull(), "missing"),
            (F.col("_code") == "", "blank"),
            (F.col("applicant_id").isNotNull() & F.coalesce(F.array_contains("_own", F.col("_code")), F.lit(False)), "self"),
            (F.col("referrers").isNull(), "unknown"),
            (F.col("referrers") == 0, "not_driver"),
        ]
    )
    return j.select(
        "sk_applicantdetail",
        "applicant_id",
        F.coalesce(outcome, F.lit("valid")).alias("outcome"),
        F.coalesce("referrers", F.lit(0)).cast("bigint").alias("referrers"),
    )


def referral_rejection_summary(t: Tables) -> DataFrame:
    """Applications per invitation-code outcome, and how many became active drivers."""
    res = invitation_code_resolution(t)
    active = (
        t.ops_dim_driver.select(F.col("sk_driver").alias("fk_driver_id"), F.col("id_driver").alias("applicant_id"))
        .join(t.ops_fac_journey_min_do_driver.select("fk_driver_id"), "fk_driver_id", "left_semi")
        .select("applicant_id")
        .distinct()
        .withColumn("_active", F.lit(True))
    )
    return (
        res.join(active, "applicant_id", "left")
        .groupBy("outcome")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("applications"),
            F.count("applicant_id").cast("bigint").alias("drivers"),
            F.count_if(F.coalesce(F.col("_active"), F.lit(False))).cast("bigint").alias("first_dropoffs"),
        )
    )

