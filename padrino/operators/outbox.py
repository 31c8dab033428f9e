"""Outbox tables: every external effect as a row with a de-duplication key.

Messages are not sent from Spark tasks.  Each job writes the documents it
wants delivered -- campaign triggers, profile attribute documents, cohort
uploads -- as rows; a sender outside the job delivers them and drops keys it
has already delivered, so a rerun never sends twice.  No credentials or
endpoints appear in the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padrino.functions.payloads import json_text
from padrino.functions.sequence import with_row_index
from padrino.operators.enrolment import participant_cohort, skipped_candidates
from padrino.operators.profiles import PROFILE_FIELDS
from padrino.sources.schemas import PAYMENT_COLUMNS


def _trigger_payload(campaign, recipient) -> F.Column:
    return json_text(
        campaign.alias("campaign_id"),
        F.array(F.struct(recipient.alias("external_user_id"))).alias("recipients"),
    )


def campaign_outbox(appended: DataFrame, requests: DataFrame, enrol_campaign: str,
                    referrer_bonus_campaign: str, applicant_bonus_campaign: str) -> DataFrame:
    """One trigger to the referrer per new enrolment and one to each payee per bonus leg."""
    enrol = appended.select(
        F.concat(F.lit("enrolment:"), F.col("applicant_id")).alias("dedup_key"),
        F.lit("enrolment").alias("kind"),
        F.lit(enrol_campaign).alias("campaign_id"),
        F.col("godfather_id").alias("recipient"),
    )
    bonus = requests.select(
        F.col("referral_bonus_id").alias("dedup_key"),
        F.lit("bonus").alias("kind"),
        F.when(F.col("type") == "godfather", F.lit(referrer_bonus_campaign))
        .otherwise(F.lit(applicant_bonus_campaign))
        .alias("campaign_id"),
        F.col("driver_id").alias("recipient"),
    )
    both = enrol.unionByName(bonus)
    return both.withColumn("payload", _trigger_payload(F.col("campaign_id"), F.col("recipient")))


def profile_outbox(referrer_profiles: DataFrame, applicant_profiles: DataFrame) -> DataFrame:
    """One JSON attribute document per referrer and per applicant."""

    def docs(profiles: DataFrame, audience: str, prefix: str) -> DataFrame:
        members = [F.col("external_id")] + [F.col(f"{prefix}{f}_str") for f in PROFILE_FIELDS]
        return profiles.select(
            F.lit(audience).alias("audience"),
            F.col("external_id").alias("recipient"),
            json_text(*members).alias("payload"),
        )

    return docs(referrer_profiles, "referrer", "referrals_").unionByName(
        docs(applicant_profiles, "applicant", "referrals_gf_")
    )


def changed_profile_outbox(changes: DataFrame) -> DataFrame:
    """The documents of :func:`padrino.operators.profiles.changed_profiles`, in the form of :func:`profile_outbox`."""

    def docs(audience: str, prefix: str) -> DataFrame:
        renamed = [F.col(f).alias(f"{prefix}{f}_str") for f in PROFILE_FIELDS]
        return changes.filter(F.col("audience") == audience).select(F.col("recipient").alias("external_id"), *renamed)

    return profile_outbox(docs("referrer", "referrals_"), docs("applicant", "referrals_gf_"))


def payment_documents(payments: DataFrame) -> DataFrame:
    """One payment document per ledger row handed to the payment store."""
    return payments.withColumn("payload", json_text(*[F.col(c) for c in PAYMENT_COLUMNS]))


def cohort_outbox(cohort: DataFrame, bucket_size: int = 10_000, extra: dict[str, str] | None = None) -> DataFrame:
    """The cohort as sorted id arrays of at most ``bucket_size`` ids each.

    Ids are numbered in code-point order without a single-task sort (see
    :func:`padrino.functions.sequence.with_row_index`); bucket ``k`` holds
    positions ``k*B .. k*B+B-1``, so every collected array is bounded by ``B``.
    ``extra`` adds fixed members (for example a cohort name) to each payload.
    """
    if bucket_size < 1:
        raise ValueError("bucket_size must be positive")
    numbered = with_row_index(cohort.select("applicant_id"), ["applicant_id"], "_pos")
    grouped = numbered.groupBy((F.col("_pos") / F.lit(bucket_size)).cast("int").alias("bucket")).agg(
        F.sort_array(F.collect_list("applicant_id")).alias("ids")
    )
    members = [F.lit(v).alias(k) for k, v in (extra or {}).items()] + [F.col("ids")]
    return grouped.select("bucket", "ids", json_text(*members).alias("payload"))


def run_totals(participants: DataFrame, candidates: DataFrame, appended: DataFrame, requests: DataFrame) -> DataFrame:
    """One row of run totals for the alert channel.

    active_before -- distinct applicants with a non-obsolete row before the run;
    new_participants -- rows the run appends; skipped -- distinct candidate
    applicants already enrolled; bonus_legs -- payable legs.  The four counts
    are stacked and summed in one global aggregate (no cross join).
    """
    parts = [
        participant_cohort(participants, active_only=True).select(F.lit(1).alias("active_before")),
        appended.select(F.lit(1).alias("new_participants")),
        skipped_candidates(participants, candidates).select("applicant_id").distinct().select(F.lit(1).alias("skipped")),
        requests.select(F.lit(1).alias("bonus_legs")),
    ]
    cols = ["active_before", "new_participants", "skipped", "bonus_legs"]
    stacked = None
    for frame in parts:
        shaped = frame.select(*[F.col(c) if c in frame.columns else F.lit(0).alias(c) for c in cols])
        stacked = shaped if stacked is None else stacked.unionByName(shaped)
    return stacked.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
