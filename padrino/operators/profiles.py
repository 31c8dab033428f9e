"""Per-person profile lists sent to the messaging system.

Each referrer (and each applicant) gets ten comma-separated lists with one
aligned slot per open referral.  Slots are collected once per person as an
array of structs, sorted inside the aggregate (a shuffle never preserves an
earlier ``orderBy``) and projected into the ten lists, so the lists can never
fall out of step.  ``collect_list`` combines map-side; the final array is the
document itself and grows only with that person's referrals.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padrino.functions.time import format_local
from padrino.sources.schemas import PARTICIPANT_COLUMNS

PROFILE_FIELDS = [
    "name",
    "email",
    "dateline",
    "required_do",
    "state",
    "actual_do",
    "updated_at_local",
    "conditions_week_num",
    "conditions_godfather_amount",
    "conditions_applicant_amount",
]

DATE_FORMATS = {
    # style -> (deadline format, update-time format, text of a cleared date slot)
    "dmy": ("dd/MM/yyyy", "dd/MM/yyyy hh:mm", ""),
    "iso": ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm:ss", "''"),
}


def _quoted_date(col: Column, fmt: str) -> Column:
    return F.concat(F.lit("'"), format_local(col, fmt), F.lit("'"))


def _slot_values(name_col: str, email_col: str, style: str) -> list[Column]:
    if style not in DATE_FORMATS:
        raise ValueError(f"unknown profile style {style!r}; use 'dmy' or 'iso'")
    dl_fmt, up_fmt, cleared_date = DATE_FORMATS[style]
    clear = F.col("state") == "clear"

    def slot(value: Column, cleared: str = "") -> Column:
        return F.when(clear, F.lit(cleared)).otherwise(F.coalesce(value, F.lit("")))

    return [
        slot(F.col(name_col)),
        slot(F.col(email_col)),
        slot(_quoted_date(F.col("dateline_dttm"), dl_fmt), cleared_date),
        slot(F.col("conditions_required_do").cast("string")),
        slot(F.col("state")),
        slot(F.col("do_num").cast("string")),
        slot(_quoted_date(F.col("updated_at_local"), up_fmt), cleared_date),
        slot(F.col("conditions_week_num").cast("string")),
        slot(F.col("conditions_amount_granted_godfather").cast("string")),
        slot(F.col("conditions_amount_granted_applicant").cast("string")),
    ]


def _nulls_last(cols: list[str]) -> list[Column]:
    keys: list[Column] = []
    for c in cols:
        keys += [F.col(c).isNull(), F.col(c)]
    return keys


def build_profiles(participants: DataFrame, key: str, order: list[str], name_col: str, email_col: str,
                   prefix: str, style: str = "dmy") -> DataFrame:
    """Ten aligned lists per ``key`` over open participant rows."""
    rows = participants.filter(
        F.col(key).isNotNull() & F.col("state").isNotNull() & (F.col("state") != "obsolete")
    )
    sort_keys = _nulls_last(order)
    values = _slot_values(name_col, email_col, style)
    slot = F.struct(
        *[k.alias(f"k{i}") for i, k in enumerate(sort_keys)],
        *[v.alias(f"v{i}") for i, v in enumerate(values)],
    )
    grouped = rows.groupBy(F.col(key).alias("external_id")).agg(F.array_sort(F.collect_list(slot)).alias("_slots"))

    def field_of(i: int):
        return lambda s: s[f"v{i}"]

    lists = [
        F.array_join(F.transform("_slots", field_of(i)), ", ").alias(f"{prefix}{field}_str")
        for i, field in enumerate(PROFILE_FIELDS)
    ]
    return grouped.select("external_id", *lists)


def touched_people(before: DataFrame, after: DataFrame) -> DataFrame:
    """Applicants and referrers of the participant rows that differ between two snapshots.

    Rows that are the same in both, but for their refresh time, cancel out in one aggregation.
    """
    identity = ["applicant_id", "godfather_id", "created_at_utc", "applicant_email", "dateline_dttm"]
    values = F.struct(*[c for c in PARTICIPANT_COLUMNS if c not in (*identity, "updated_at_utc", "updated_at_local")])
    both = before.withColumn("_new", F.lit(0)).unionByName(after.select(*before.columns).withColumn("_new", F.lit(1)))
    # Rows that share all sort keys of a list may change places with their refresh time: they count as touched.
    steady = (F.col("_rows") == 2) & (F.col("_after") == 1) & F.col("_low").eqNullSafe(F.col("_high"))
    return (
        both.groupBy(*identity)
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum("_new").alias("_after"), F.min(values).alias("_low"), F.max(values).alias("_high"))
        .filter(~steady)
        .select("applicant_id", "godfather_id")
    )


def changed_profiles(before: DataFrame, after: DataFrame, touched: DataFrame, style: str = "dmy") -> DataFrame:
    """Profiles that differ between two participant snapshots, for referrers and applicants alike.

    One row per ``audience`` and ``recipient`` with ``change`` (``new``, ``changed`` or ``removed``) and the ten new
    lists; a later refresh time alone is no change, and the lists of a removed profile are empty texts.
    Lists are built only for ``touched`` people (:func:`touched_people`), not for everyone in the programme.
    """

    def compare(audience: str, key: str, build, prefix: str) -> DataFrame:
        people = touched.select(key).distinct()

        def lists(snapshot: DataFrame, mark: str) -> DataFrame:
            made = build(snapshot.join(people, key, "left_semi"), style)
            return made.select(F.col("external_id").alias("recipient"), F.struct(*[F.col(f"{prefix}{f}_str").alias(f) for f in PROFILE_FIELDS]).alias(mark))

        pairs = lists(before, "_old").join(lists(after, "_now"), "recipient", "full")
        same = [F.col(f"_old.{f}").eqNullSafe(F.col(f"_now.{f}")) for f in PROFILE_FIELDS if f != "updated_at_local"]
        change = F.when(F.col("_old").isNull(), "new").when(F.col("_now").isNull(), "removed").when(~reduce(and_, same), "changed")
        return pairs.select(
            F.lit(audience).alias("audience"), "recipient", change.alias("change"), *[F.coalesce(f"_now.{f}", F.lit("")).alias(f) for f in PROFILE_FIELDS]
        ).filter(F.col("change").isNotNull())

    return compare("referrer", "godfather_id", referrer_profiles, "referrals_").unionByName(
        compare("applicant", "applicant_id", applicant_profiles, "referrals_gf_")
    )


def referrer_profiles(participants: DataFrame, style: str = "dmy") -> DataFrame:
    """One row per referrer; slots ordered by enrolment time, e-mail, applicant, deadline."""
    return build_profiles(
        participants,
        key="godfather_id",
        order=["created_at_utc", "applicant_email", "applicant_id", "dateline_dttm"],
        name_col="applicant_fullname",
        email_col="applicant_email",
        prefix="referrals_",
        style=style,
    )


def applicant_profiles(participants: DataFrame, style: str = "dmy") -> DataFrame:
    """One row per applicant showing its referrer's name and the code it typed."""
    return build_profiles(
        participants,
        key="applicant_id",
        order=["created_at_utc", "applicant_email", "godfather_id", "dateline_dttm"],
        name_col="godfather_fullname",
        email_col="applicant_code",
        prefix="referrals_gf_",
        style=style,
    )
