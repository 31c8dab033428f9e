"""Programme reports: funnel, costs, leaderboards, activity and payment follow-up.

All reports are hash aggregations over the state tables or over reduced
journey facts; none collects a group into one task except where the report
row is itself that group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from padrino.functions.time import add_days, local_now, micros_between
from padrino.operators import progress
from padrino.sources.tables import Tables

STATES = ["on_time", "achieved", "expired", "clear", "obsolete"]


def monday_of(ts: Column) -> Column:
    """The Monday on or before the date of ``ts``."""
    return F.date_trunc("week", ts.cast("date").cast("timestamp_ntz")).cast("date")


def referral_funnel(participants: DataFrame) -> DataFrame:
    """Distinct applicants per (first drop-off region, cohort week), by state and paid."""
    p = participants.withColumn("cohort_week", monday_of(F.col("first_do_local_dttm")))
    aid = F.col("applicant_id")
    aggs = [F.count_distinct(aid).alias("enrolled")]
    aggs += [F.count_distinct(F.when(F.col("state") == s, aid)).alias(s) for s in STATES]
    aggs += [F.count_distinct(F.when(F.col("bonus_request_id").isNotNull(), aid)).alias("paid")]
    return p.groupBy("first_do_region_id", "cohort_week").agg(*aggs).select(
        "first_do_region_id", "cohort_week", *[F.col(c).cast("bigint").alias(c) for c in ["enrolled", *STATES, "paid"]]
    )


def bonus_cost_by_region(ledger: DataFrame) -> DataFrame:
    """Legs and cost per (region, currency, accounting date), in minor and major units."""
    major = F.when(
        F.col("amount").isNotNull() & F.col("currency_factor").isNotNull() & (F.col("currency_factor") != 0),
        F.col("amount") / F.col("currency_factor"),
    )
    return ledger.groupBy("region_id", "currency", "amount_dated_at").agg(
        F.count(F.lit(1)).cast("bigint").alias("legs"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("amount_minor"),
        F.coalesce(F.sum(major), F.lit(0.0)).cast("double").alias("amount_major"),
    )


def referrer_leaderboard(participants: DataFrame, top: int = 10) -> DataFrame:
    """Top referrers per region by successful referrals (achieved or paid)."""
    aid = F.col("applicant_id")
    success = (F.col("state") == "achieved") | F.col("bonus_request_id").isNotNull()
    per = participants.filter(F.col("godfather_id").isNotNull()).groupBy("first_do_region_id", "godfather_id").agg(
        F.count_distinct(F.when(success, aid)).cast("bigint").alias("successful"),
        F.count_distinct(aid).cast("bigint").alias("referrals"),
    )
    w = Window.partitionBy("first_do_region_id").orderBy(
        F.desc("successful"), F.desc("referrals"), F.asc("godfather_id")
    )
    return (
        per.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("first_do_region_id", F.col("rank").cast("int").alias("rank"), "godfather_id", "successful", "referrals")
    )


def once_per_journey(journeys: DataFrame) -> DataFrame:
    """One row per ``sk_journey``; of copies that differ, the least by its other columns."""
    rest = [c for c in journeys.columns if c != "sk_journey"]
    return journeys.groupBy("sk_journey").agg(F.min(F.struct(*rest)).alias("_row")).select("sk_journey", "_row.*")


def driver_daily_dropoffs(t: Tables) -> DataFrame:
    """Completed and strange (pricing rule) journeys per driver and local day."""
    j = once_per_journey(
        progress.completed_journeys(t, ["sk_journey", "fk_driver_id", "dt_start_local_at"])
        .filter(F.col("dt_start_local_at").isNotNull())
    )
    drivers = t.ops_dim_driver.select(F.col("sk_driver").alias("fk_driver_id"), F.col("id_driver").alias("driver_id")).distinct()
    strange = progress.strange_journeys(t, "pricing").withColumn("_s", F.lit(True))
    # From here on every journey is one row and both lookups are unique
    # on their keys, so plain counts (partial aggregation, no distinct
    # expansion) are exact.
    return (
        j.join(drivers, "fk_driver_id")
        .join(strange, "sk_journey", "left")
        .groupBy("driver_id", F.col("dt_start_local_at").alias("local_date"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("dropoffs"),
            F.count_if(F.coalesce(F.col("_s"), F.lit(False))).cast("bigint").alias("strange"),
        )
    )


def strange_rate_by_agency(t: Tables) -> DataFrame:
    """Share of completed journeys flagged strange (pricing rule) per agency."""
    j = once_per_journey(progress.completed_journeys(t, ["sk_journey", "fk_agency_id"]))
    agency = t.dimension("ops_dim_agency").select(F.col("sk_agency").alias("fk_agency_id"), "id_agency")
    strange = progress.strange_journeys(t, "pricing").withColumn("_s", F.lit(True))
    per = (
        j.join(agency, "fk_agency_id")
        .join(strange, "sk_journey", "left")
        .groupBy("id_agency")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("dropoffs"),
            F.count_if(F.coalesce(F.col("_s"), F.lit(False))).cast("bigint").alias("strange"),
        )
    )
    return per.withColumn("strange_share", F.col("strange") / F.col("dropoffs"))


def counted_journeys(t: Tables, participants: DataFrame, rule: str) -> DataFrame:
    """Per distinct (applicant, deadline): its journeys counted by the refresh, one row each."""
    keys = participants.select("applicant_id", "dateline_dttm").filter(F.col("applicant_id").isNotNull()).distinct()
    j = progress.participant_journeys(t, keys).join(
        progress.strange_journeys(t, rule).withColumn("is_strange", F.lit(True)), "sk_journey", "left"
    )
    return (
        j.join(keys, "applicant_id")
        .filter(F.col("local_start") < F.col("dateline_dttm"))
        .groupBy("applicant_id", "dateline_dttm", "sk_journey")
        .agg(F.min("local_start").alias("local_start"), F.coalesce(F.max("is_strange"), F.lit(False)).alias("is_strange"))
    )


def time_to_goal(t: Tables, participants: DataFrame | None = None, rule: str = "alerts",
                 salts: int = 32) -> DataFrame:
    """When each participant reached its goal, and how many days that took.

    The goal is met at the participant's k-th non-strange counted journey in
    local-start order (k = the frozen goal).  Rather than one window over all
    of a participant's journeys -- a single task for a very active driver --
    the journeys are split by a hash salt, each salt keeps only its k
    earliest, and the k-th is picked from at most ``salts * k`` survivors.  The answer is exact.
    """
    participants = t.referral_participants if participants is None else participants
    rows = (
        participants.select("applicant_id", "dateline_dttm", "first_do_local_dttm", "conditions_required_do")
        .filter(F.col("conditions_required_do") >= 1)
        .distinct()
    )
    # The highest goal bounds what a salt keeps; each row then picks its own goal's journey.
    goals = rows.groupBy("applicant_id", "dateline_dttm").agg(F.max("conditions_required_do").alias("_most"))
    j = counted_journeys(t, participants, rule).filter(~F.col("is_strange")).join(goals, ["applicant_id", "dateline_dttm"])
    order = [F.col("local_start"), F.col("sk_journey")]
    salted = j.withColumn("_salt", F.pmod(F.xxhash64("sk_journey"), F.lit(salts)))
    w_salt = Window.partitionBy("applicant_id", "dateline_dttm", "_salt").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(w_salt)).filter(F.col("_r") <= F.col("_most"))
    w_all = Window.partitionBy("applicant_id", "dateline_dttm").orderBy(*order)
    kth = (
        survivors.withColumn("_r", F.row_number().over(w_all))
        .filter(F.col("_r") <= F.col("_most"))
        .select("applicant_id", "dateline_dttm", F.col("_r").alias("conditions_required_do"), F.col("local_start").alias("goal_reached_local"))
    )
    hit = rows.join(kth, ["applicant_id", "dateline_dttm", "conditions_required_do"])
    micros = micros_between(F.col("first_do_local_dttm"), F.col("goal_reached_local"))
    return hit.select(
        "applicant_id",
        "dateline_dttm",
        "goal_reached_local",
        (micros / F.lit(86_400_000_000.0)).alias("days_to_goal"),
    )


def cohort_weekly_activity(t: Tables, participants: DataFrame | None = None) -> DataFrame:
    """Distinct active applicants per (cohort week, weeks since first drop-off)."""
    participants = t.referral_participants if participants is None else participants
    first = (
        participants.filter(F.col("applicant_id").isNotNull() & F.col("first_do_local_dttm").isNotNull())
        .groupBy("applicant_id")
        .agg(F.min("first_do_local_dttm").alias("first_do"))
        .withColumn("cohort_week", monday_of(F.col("first_do")))
    )
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).cast("bigint").alias("cohort_size"))
    j = progress.participant_journeys(t, first).filter(F.col("local_start").isNotNull())
    micros_per_week = 7 * 86_400_000_000
    offset = F.floor(micros_between(F.col("first_do"), F.col("local_start")) / F.lit(micros_per_week)).cast("int")
    act = (
        j.join(first, "applicant_id")
        .select("applicant_id", "cohort_week", offset.alias("week_offset"))
        .filter(F.col("week_offset") >= 0)
        .groupBy("cohort_week", "week_offset")
        .agg(F.count_distinct("applicant_id").cast("bigint").alias("active"))
    )
    return act.join(sizes, "cohort_week").select("cohort_week", "week_offset", "cohort_size", "active")


def _first_row(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def pending_payments(participants: DataFrame, as_of) -> DataFrame:
    """Achieved, unpaid bonuses and the days left before ageing to 'clear'."""
    pos_g = F.coalesce(F.col("conditions_amount_granted_godfather") > 0, F.lit(False))
    pos_a = F.coalesce(F.col("conditions_amount_granted_applicant") > 0, F.lit(False))
    rows = participants.filter(
        (F.col("state") == "achieved") & F.col("bonus_request_id").isNull() & (pos_g | pos_a)
    )
    first = _first_row(
        rows,
        ["applicant_id", "godfather_id"],
        [F.asc_nulls_last("created_at_utc"), F.asc_nulls_last("dateline_dttm"), F.asc_nulls_last("first_do_journey_id")],
    )
    local = local_now(as_of, F.col("timezone"))
    micros = micros_between(local, add_days(F.col("dateline_dttm"), 7))
    return first.select(
        "applicant_id",
        "godfather_id",
        F.when(pos_g, F.col("conditions_amount_granted_godfather")).otherwise(0).cast("int").alias("due_referrer"),
        F.when(pos_a, F.col("conditions_amount_granted_applicant")).otherwise(0).cast("int").alias("due_applicant"),
        "currency",
        F.floor(micros / F.lit(86_400_000_000)).cast("int").alias("days_to_clear"),
    )


def deadline_reminders(participants: DataFrame, as_of, hours: int = 48) -> DataFrame:
    """On-time participants short of their goal whose deadline is within ``hours``."""
    local = local_now(as_of, F.col("timezone"))
    rows = participants.withColumn("_local", local).filter(
        (F.col("state") == "on_time")
        & F.col("_local").isNotNull()
        & (F.col("dateline_dttm") > F.col("_local"))
        & (F.col("dateline_dttm") <= F.timestamp_add("HOUR", F.lit(hours), F.col("_local")))
        & (F.col("do_num") < F.col("conditions_required_do"))
    )
    first = _first_row(
        rows,
        ["applicant_id", "dateline_dttm"],
        [F.asc_nulls_last("created_at_utc"), F.asc_nulls_last("godfather_id"), F.asc_nulls_last("do_num")],
    )
    micros = micros_between(F.col("_local"), F.col("dateline_dttm"))
    return first.select(
        "applicant_id",
        "dateline_dttm",
        "godfather_id",
        (F.col("conditions_required_do") - F.col("do_num")).cast("bigint").alias("remaining"),
        (micros / F.lit(3_600_000_000.0)).alias("hours_left"),
    )


def state_distribution(participants: DataFrame) -> DataFrame:
    """Rows and distinct applicants per (first drop-off region, state)."""
    return participants.groupBy("first_do_region_id", "state").agg(
        F.count(F.lit(1)).cast("bigint").alias("participant_rows"),
        F.count_distinct("applicant_id").cast("bigint").alias("applicants"),
    )


def state_transitions(refreshed_with_old: DataFrame) -> DataFrame:
    """Row counts per (old state, new state) of one refresh (``old_state`` carried along)."""
    return refreshed_with_old.groupBy("old_state", F.col("state").alias("new_state")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )


def frozen_terms_audit(participants: DataFrame, intervals: DataFrame) -> DataFrame:
    """Participant rows whose frozen terms differ from the version in force at enrolment.

    The interval join is an equi-join on the region plus a range condition;
    a region has few versions, so each participant meets only a handful.
    """
    pairs = [
        ("conditions_required_do", "required_do_num"),
        ("conditions_week_num", "week_num_limit"),
        ("conditions_amount_granted_godfather", "amount_granted_godfather"),
        ("conditions_amount_granted_applicant", "amount_granted_applicant"),
        ("currency", "currency"),
        ("currency_factor", "currency_factor"),
        ("tax_code", "tax_code"),
    ]
    p = participants
    iv = intervals.select(
        F.col("region_id").alias("_region"),
        "valid_from",
        "valid_to",
        *[F.col(b).alias(f"_t_{b}") for _, b in pairs],
    )
    cond = (
        (F.col("first_do_region_id") == F.col("_region"))
        & (F.col("valid_from") <= F.col("created_at_utc"))
        & (F.col("valid_to").isNull() | (F.col("created_at_utc") < F.col("valid_to")))
    )
    joined = p.join(iv, cond, "left")
    diffs = F.filter(
        F.array(*[F.when(~F.col(a).eqNullSafe(F.col(f"_t_{b}")), F.lit(a)) for a, b in pairs]),
        lambda x: x.isNotNull(),
    )
    status = F.when(F.col("_region").isNull(), F.lit("no_terms")).when(F.size(diffs) > 0, F.lit("differs"))
    return (
        joined.select(
            "applicant_id",
            "godfather_id",
            "created_at_utc",
            status.alias("status"),
            F.when(F.col("_region").isNull(), F.array().cast("array<string>")).otherwise(diffs).alias("differing"),
        )
        .filter(F.col("status").isNotNull())
    )


def payee_statement(ledger: DataFrame) -> DataFrame:
    """Per payee, currency and accounting month: legs, distinct bonus ids and amounts.

    Repeated bonus ids are counted as paid (they were paid); ``bonus_ids``
    next to ``legs`` shows how many of the legs were repeats.
    """
    major = F.when(F.col("currency_factor") != 0, F.col("amount") / F.col("currency_factor"))
    return ledger.groupBy(
        "driver_id", "currency", F.trunc("amount_dated_at", "month").alias("month")
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("legs"),
        F.count_distinct("referral_bonus_id").cast("bigint").alias("bonus_ids"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("amount_minor"),
        F.coalesce(F.sum(major), F.lit(0.0)).cast("double").alias("amount_major"),
    )


def ledger_sync_backlog(ledger: DataFrame) -> DataFrame:
    """Ledger rows not yet synchronised downstream."""
    return ledger.filter(F.col("sended_to_couch").isNull() | F.col("couchdb_id").isNull()).select(
        "id", "referral_bonus_id", "driver_id", "amount", "currency", "created_at_utc"
    )


def double_payment_audit(ledger: DataFrame) -> DataFrame:
    """Bonus ids stored more than once and the amount paid beyond the first row."""
    first = F.min(F.struct(F.col("created_at_utc").isNull(), "created_at_utc", F.col("id").isNull(), "id",
                           F.coalesce("amount", F.lit(0)).alias("amount"), "currency"))
    return (
        ledger.groupBy("referral_bonus_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("copies"),
            F.sum(F.coalesce("amount", F.lit(0))).cast("bigint").alias("_total"),
            first.alias("_first"),
            F.min("created_at_utc").alias("first_created_at"),
            F.max("created_at_utc").alias("last_created_at"),
        )
        .filter(F.col("copies") > 1)
        .select(
            "referral_bonus_id",
            "copies",
            (F.col("_total") - F.col("_first.amount")).cast("bigint").alias("overpaid"),
            F.col("_first.currency").alias("currency"),
            "first_created_at",
            "last_created_at",
        )
    )


def duplicate_participants(participants: DataFrame) -> DataFrame:
    """Applicants with more than one row: referrers involved and exact copies."""
    cols = participants.columns
    whole = participants.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (
        whole.groupBy("applicant_id")
        .agg(
            F.sum("_n").cast("bigint").alias("rows"),
            F.count_distinct("godfather_id").cast("bigint").alias("referrers"),
            F.count(F.lit(1)).alias("_distinct_rows"),
        )
        .filter(F.col("applicant_id").isNotNull() & (F.col("rows") > 1))
        .select("applicant_id", "rows", "referrers", (F.col("rows") - F.col("_distinct_rows")).cast("bigint").alias("exact_copies"))
    )


def reciprocal_referrals(participants: DataFrame) -> DataFrame:
    """Unordered pairs of users who referred each other."""
    edges = (
        participants.select(F.col("godfather_id").alias("src"), F.col("applicant_id").alias("dst"))
        .filter(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .distinct()
    )
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return (
        edges.join(back, ["src", "dst"], "left_semi")
        .filter(F.col("src") < F.col("dst"))
        .select(F.col("src").alias("user_a"), F.col("dst").alias("user_b"))
    )
