"""Refresh: count valid drop-offs and move participants along the state ladder.

Plan shape: journeys are reduced before they are shuffled.  The end-state
filter is a broadcast semi-join on the fixed end-state dimension, the driver
mapping keeps only drivers that are open participants (adaptive execution
broadcasts it when small; a runtime Bloom filter prunes the fact side
otherwise), and regions are a broadcast lookup.  Only then are journeys
de-duplicated on ``sk_journey`` and aggregated per participant.  The strange
flag comes from a semi-join with the (small) set of journeys that carry a
strange totals row, so the full totals table is never joined row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padrino.functions.time import as_of_literal, local_now, state_ladder, to_local
from padrino.sources.schemas import PARTICIPANT_COLUMNS
from padrino.sources.tables import Tables, bounded_broadcast

STRANGE_ALERT_PATTERNS = ["%distance_too_short%", "%duration_too_short%"]
"""SQL LIKE patterns of the alert rule ('_' matches any one character)."""

STRANGE_PRICING_SOURCE = "strange_journey"
"""Pricing source that marks a suspicious journey under the pricing rule."""


def strange_by_alerts(alerts: Column) -> Column:
    """Alert rule: the alert text matches a short-distance or short-duration pattern."""
    cond = None
    for p in STRANGE_ALERT_PATTERNS:
        c = alerts.like(p)
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def strange_by_pricing(source: Column) -> Column:
    """Pricing rule: the journey was priced as a strange journey."""
    return F.coalesce(source == F.lit(STRANGE_PRICING_SOURCE), F.lit(False))


def strange_flag(totals: DataFrame, rule: str) -> Column:
    if rule == "alerts":
        return strange_by_alerts(F.col("ds_alerts"))
    if rule == "pricing":
        return strange_by_pricing(F.col("ds_pricing_source"))
    raise ValueError(f"unknown strange-journey rule {rule!r}; use 'alerts' or 'pricing'")


def flag_strange(totals: DataFrame, rule: str) -> DataFrame:
    """One row per distinct (journey, rule column) with its strange flag."""
    col = "ds_alerts" if rule == "alerts" else "ds_pricing_source"
    return (
        totals.select(F.col("fk_journey_id").alias("journey_id"), col)
        .distinct()
        .withColumn("is_strange", strange_flag(totals, rule))
    )


def strange_journeys(t: Tables, rule: str) -> DataFrame:
    """Distinct ids of journeys with at least one strange totals row."""
    totals = t.ops_fac_journeytotals
    return totals.filter(strange_flag(totals, rule)).select(F.col("fk_journey_id").alias("sk_journey")).distinct()


def completed_journeys(t: Tables, columns: list[str] | None = None) -> DataFrame:
    """Journey facts that ended in a drop-off (copies not yet removed)."""
    j = t.ops_fac_journey.join(t.dropoff_states(), "fk_end_state_id", "left_semi")
    return j if columns is None else j.select(*columns)


def region_zones(t: Tables) -> DataFrame:
    """Broadcast lookup ``fk_region_id -> (region_id, zone)``."""
    return t.dimension("ops_dim_region").select(
        F.col("sk_region").alias("fk_region_id"),
        F.col("id_region").alias("region_id"),
        F.col("ds_time_zone").alias("time_zone"),
    )


def open_participants(participants: DataFrame, states: list[str] | None = None) -> DataFrame:
    """Participant rows whose journeys are counted (not obsolete, or in ``states``)."""
    if states is None:
        return participants.filter(F.col("state").isNotNull() & (F.col("state") != "obsolete"))
    return participants.filter(F.col("state").isin(list(states)))


def participant_journeys(t: Tables, keys: DataFrame) -> DataFrame:
    """Completed journeys of the drivers in ``keys`` (applicant_id, ...).

    Output: applicant_id, sk_journey, tm_start_utc_at, local_start (own-zone
    wall clock, NULL for unknown zones), fk_region_id, dt_start_local_at.
    Exact copies of a journey are not removed here: every caller aggregates
    per ``sk_journey`` next, and that aggregation collapses copies map-side
    without an extra shuffle.
    """
    ids = keys.select("applicant_id").distinct()
    drivers = (
        t.ops_dim_driver.select(F.col("sk_driver").alias("fk_driver_id"), F.col("id_driver").alias("applicant_id"))
        .join(ids, "applicant_id", "left_semi")
        .distinct()
    )
    j = completed_journeys(t, ["sk_journey", "fk_driver_id", "fk_region_id", "tm_start_utc_at", "dt_start_local_at"])
    return (
        j.join(drivers, "fk_driver_id")
        .join(region_zones(t), "fk_region_id", "left")
        .select(
            "applicant_id",
            "sk_journey",
            "fk_region_id",
            "tm_start_utc_at",
            "dt_start_local_at",
            to_local(F.col("tm_start_utc_at"), F.col("time_zone")).alias("local_start"),
        )
    )


def journey_progress(t: Tables, participants: DataFrame | None = None, rule: str = "alerts",
                     journeys: DataFrame | None = None, any_state: bool = False) -> DataFrame:
    """Gross, strange and net drop-offs of each open (with ``any_state``, every) participant before its deadline.

    A journey counts when its start, in its own region's zone, is strictly
    before the deadline; counts are summed across regions.  ``journeys`` may
    supply pre-staged rows (applicant_id, sk_journey, local_start, is_strange)
    instead of reading the warehouse.
    """
    participants = t.referral_participants if participants is None else participants
    counted_rows = participants if any_state else open_participants(participants)
    keys = counted_rows.select("applicant_id", "dateline_dttm").distinct()
    if journeys is None:
        journeys = participant_journeys(t, keys).join(
            strange_journeys(t, rule).withColumn("is_strange", F.lit(True)), "sk_journey", "left"
        )
    counted = (
        journeys.join(keys, "applicant_id")
        .filter(F.col("local_start") < F.col("dateline_dttm"))
        .select("applicant_id", "dateline_dttm", "sk_journey", F.coalesce("is_strange", F.lit(False)).alias("is_strange"))
        .groupBy("applicant_id", "dateline_dttm", "sk_journey")
        .agg(F.max("is_strange").alias("is_strange"))
    )
    return (
        counted.groupBy("applicant_id", "dateline_dttm")
        .agg(F.count(F.lit(1)).alias("do_gross"), F.count_if("is_strange").alias("do_strange"))
        .select(
            "applicant_id",
            "dateline_dttm",
            F.col("do_gross").cast("bigint").alias("do_gross"),
            F.col("do_strange").cast("bigint").alias("do_strange"),
            (F.col("do_gross") - F.col("do_strange")).cast("bigint").alias("do_net"),
        )
    )


def refresh_participants(participants: DataFrame, progress: DataFrame, as_of, age_idle: bool = False,
                         states: list[str] | None = None, clear_days: int = 7,
                         obsolete_days: int = 9, carry: list[str] | None = None) -> DataFrame:
    """New snapshot: recounted drop-offs, the ladder in local time, audit stamps.

    A row is updated when it is open (``states`` or, by default, any state but
    obsolete), has a time zone, and has a progress row for its applicant and
    deadline.  With ``age_idle`` open rows without progress are also aged
    (counters kept).  Every other row and column passes through unchanged, so
    the row multiset is preserved.  The progress side is unique on its key,
    so the left join never multiplies rows.  ``carry`` names extra input
    columns to pass through (for example the old state, for transition counts).
    """
    carry = list(carry or [])
    p = participants.select(*PARTICIPANT_COLUMNS, *carry)
    prog = progress.select(
        "applicant_id",
        "dateline_dttm",
        F.col("do_net").alias("_net"),
        F.col("do_strange").alias("_strange"),
        F.lit(True).alias("_matched"),
    )
    joined = p.join(prog, ["applicant_id", "dateline_dttm"], "left")
    if states is None:
        is_open = F.col("state").isNotNull() & (F.col("state") != "obsolete")
    else:
        is_open = F.col("state").isin(list(states))
    local = local_now(as_of, F.col("timezone"))
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    eligible = is_open & local.isNotNull()
    update = eligible & (matched | F.lit(age_idle))
    new_do = F.when(matched, F.col("_net")).otherwise(F.col("do_num"))
    new_strange = F.when(matched, F.col("_strange")).otherwise(F.col("do_strange_num"))
    new_state = state_ladder(F.col("dateline_dttm"), local, new_do, F.col("conditions_required_do"),
                             clear_days, obsolete_days)
    changes = {
        "do_num": F.when(update, new_do).otherwise(F.col("do_num")),
        "do_strange_num": F.when(update, new_strange).otherwise(F.col("do_strange_num")),
        "state": F.when(update, new_state).otherwise(F.col("state")),
        "updated_at_utc": F.when(update, as_of_literal(as_of)).otherwise(F.col("updated_at_utc")),
        "updated_at_local": F.when(update, local).otherwise(F.col("updated_at_local")),
    }
    return joined.select(*[changes[c].alias(c) if c in changes else F.col(c) for c in PARTICIPANT_COLUMNS], *carry)


def stage_journeys(t: Tables, participants: DataFrame | None = None, states: list[str] | None = None) -> DataFrame:
    """Denormalised completed journeys of the chosen participants.

    A journey is staged when its driver is a selected applicant and it started
    (UTC) before midnight two days after the deadline's date for at least one
    selected row -- a deliberately generous bound; the exact local-time test
    happens when progress is counted.  Journeys without a totals row or a
    known region are not staged; a journey with two different totals rows is
    staged twice.
    """
    participants = t.referral_participants if participants is None else participants
    chosen = open_participants(participants, states)
    bound = (
        chosen.filter(F.col("applicant_id").isNotNull() & F.col("dateline_dttm").isNotNull())
        .groupBy("applicant_id")
        .agg(F.max(F.date_add(F.col("dateline_dttm").cast("date"), 2).cast("timestamp_ntz")).alias("_bound"))
    )
    drivers = t.ops_dim_driver.select(F.col("sk_driver").alias("fk_driver_id"), F.col("id_driver").alias("driver_id"))
    j = completed_journeys(t, ["sk_journey", "id_journey", "fk_driver_id", "fk_region_id", "fk_end_state_id", "tm_start_utc_at"])
    end_state = t.dimension("ops_dim_end_state").select(
        F.col("sk_end_state").alias("fk_end_state_id"), F.col("ds_end_state").alias("end_state")
    )
    totals = t.ops_fac_journeytotals.select(F.col("fk_journey_id").alias("sk_journey"), "ds_alerts", "ds_pricing_source")
    staged = (
        j.join(drivers, "fk_driver_id")
        .join(bound, F.col("driver_id") == F.col("applicant_id"))
        .filter(F.col("tm_start_utc_at") < F.col("_bound"))
        .join(end_state, "fk_end_state_id")
        .join(region_zones(t), "fk_region_id")
        .join(totals, "sk_journey")
    )
    return staged.select(
        F.col("id_journey").alias("journey_id"),
        "driver_id",
        "end_state",
        F.col("tm_start_utc_at").alias("start_at"),
        "region_id",
        F.col("ds_alerts").alias("alerts"),
        "ds_pricing_source",
    ).distinct()


def staged_progress_input(staged: DataFrame, zones: DataFrame, rule: str) -> DataFrame:
    """Turn staged journeys (and the staged zone table) into progress input rows."""
    flag = strange_by_alerts(F.col("alerts")) if rule == "alerts" else strange_by_pricing(F.col("ds_pricing_source"))
    return (
        staged.join(bounded_broadcast(zones.select("region_id", "time_zone"), 100_000), "region_id", "left")
        .select(
            F.col("driver_id").alias("applicant_id"),
            F.col("journey_id").alias("sk_journey"),
            to_local(F.col("start_at"), F.col("time_zone")).alias("local_start"),
            flag.alias("is_strange"),
        )
    )
