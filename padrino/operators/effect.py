"""What the programme achieves, would achieve under other terms, and whom it misses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padrino.functions.time import add_days, as_of_date, known_zone, local_now
from padrino.operators import bonuses, enrolment, progress, quality, terms
from padrino.operators.reports import monday_of
from padrino.sources.tables import Tables


def terms_what_if(t: Tables, as_of, weeks: Sequence[int] = (1, 2, 3, 4), goals: Sequence[int] = (5, 10, 15, 20, 25),
                  rule: str = "alerts") -> DataFrame:
    """How many applicants met each goal within each time limit, per region.

    One pass over the journeys fills the whole grid: each applicant gets one count per time
    limit, and goals are compared with these counts.  Only applicants whose deadline under a
    time limit has passed take part in it.
    """
    people = (
        t.referral_participants.select("applicant_id", "first_do_local_dttm", "first_do_region_id", "timezone")
        .filter(known_zone("timezone").isNotNull() & F.col("first_do_local_dttm").isNotNull())
        .distinct()
    )
    deadline = {w: add_days(F.col("first_do_local_dttm"), 7 * w + 1) for w in weeks}
    starts = people.select("applicant_id", "first_do_local_dttm").distinct()
    journeys = progress.participant_journeys(t, starts).select("applicant_id", "sk_journey", "local_start")
    counts = (
        journeys.join(starts, "applicant_id")
        .filter(F.col("local_start") < deadline[max(weeks)])
        .join(progress.strange_journeys(t, rule), "sk_journey", "left_anti")
        .groupBy("applicant_id", "first_do_local_dttm", "sk_journey")
        .agg(F.min("local_start").alias("local_start"))
        .groupBy("applicant_id", "first_do_local_dttm")
        .agg(*[F.count_if(F.col("local_start") < deadline[w]).alias(f"_net_{w}") for w in weeks])
    )
    now = local_now(as_of, F.col("timezone"))
    limits = F.array(*[
        F.struct(F.lit(w).alias("weeks"), F.coalesce(F.col(f"_net_{w}"), F.lit(0)).alias("net"), (deadline[w] <= now).alias("over")) for w in weeks
    ])
    grid = (
        people.join(counts, ["applicant_id", "first_do_local_dttm"], "left")
        .select(F.col("first_do_region_id").alias("region_id"), F.inline(limits))
        .filter("over")
        .groupBy("region_id", "weeks")
        .agg(F.count(F.lit(1)).cast("bigint").alias("applicants"), *[F.count_if(F.col("net") >= g).alias(f"_goal_{g}") for g in goals])
    )
    reached = F.array(*[F.struct(F.lit(g).alias("goal"), F.col(f"_goal_{g}").cast("bigint").alias("reaching")) for g in goals])
    return grid.select("region_id", "weeks", "applicants", F.inline(reached)).select("region_id", "weeks", "goal", "applicants", "reaching")


def acquisition_cost(t: Tables, rule: str = "alerts") -> DataFrame:
    """What the programme paid per valid drop-off of the drivers it brought, by region, cohort week and currency.

    An applicant counts once, with its earliest first drop-off; its drop-offs count at any time.  The cost sums the
    ledger over the bonus ids of all referrers the applicant was enrolled with, repeated payments included.
    """
    rows = t.referral_participants.filter(F.col("applicant_id").isNotNull())
    first = F.min(F.struct("first_do_local_dttm", "godfather_id", "first_do_region_id", "currency")).alias("_first")
    people = rows.groupBy("applicant_id").agg(first).select(
        "applicant_id", F.col("_first.first_do_region_id").alias("region_id"), monday_of(F.col("_first.first_do_local_dttm")).alias("cohort_week"), F.col("_first.currency").alias("currency")
    )
    drivers = t.ops_dim_driver.select(F.col("sk_driver").alias("fk_driver_id"), F.col("id_driver").alias("applicant_id"))
    invited = drivers.join(rows.select("applicant_id").distinct(), "applicant_id", "left_semi").distinct()
    counts = (
        progress.completed_journeys(t, ["sk_journey", "fk_driver_id"])
        .join(invited, "fk_driver_id")
        .join(progress.strange_journeys(t, rule), "sk_journey", "left_anti")
        .groupBy("sk_journey", "applicant_id")
        .agg(F.lit(1).alias("_once"))
        .groupBy("applicant_id")
        .agg(F.count(F.lit(1)).alias("_dropoffs"))
    )
    group = ["region_id", "cohort_week", "currency"]
    legs = F.explode(F.array(bonuses.leg_id(bonuses.REFERRER_SUFFIX), bonuses.leg_id(bonuses.APPLICANT_SUFFIX))).alias("referral_bonus_id")
    ids = rows.select("applicant_id", legs).join(people, "applicant_id").select(*group, "referral_bonus_id").distinct()
    paid = t.referral_bonus_request.groupBy("referral_bonus_id", "currency").agg(F.sum("amount").alias("_paid"))
    cost = ids.join(paid, ["referral_bonus_id", "currency"]).groupBy(*group).agg(F.sum("_paid").alias("_cost"))
    activity = people.join(counts, "applicant_id", "left").groupBy(*group).agg(
        F.count(F.lit(1)).cast("bigint").alias("applicants"), F.coalesce(F.sum("_dropoffs"), F.lit(0)).cast("bigint").alias("dropoffs")
    )
    minor = F.coalesce("_cost", F.lit(0)).cast("bigint")
    return activity.join(cost, group, "left").select(
        *group, "applicants", "dropoffs", minor.alias("cost_minor"), F.when(F.col("dropoffs") > 0, minor / F.col("dropoffs")).alias("cost_per_dropoff")
    )


def referral_uplift(t: Tables, days: int = 28, last_days: int = 7) -> DataFrame:
    """Early activity and retention of referred drivers beside drivers who came on their own.

    A driver's window starts with its own first completed journey and lasts ``days``; the driver is
    retained if it drives in the window's ``last_days``.
    """
    drivers = t.ops_dim_driver.select(F.col("sk_driver").alias("fk_driver_id"), "id_driver").distinct()
    fact = progress.completed_journeys(t, ["sk_journey", "fk_driver_id", "fk_region_id", "tm_start_utc_at", "dt_start_local_at"])
    once = fact.groupBy("sk_journey").agg(F.min(F.struct("tm_start_utc_at", "fk_driver_id", "fk_region_id", "dt_start_local_at")).alias("_j"))
    own = once.select("sk_journey", "_j.*").join(drivers, "fk_driver_id")
    start = F.struct(F.col("tm_start_utc_at").isNull().alias("_none"), "tm_start_utc_at", "sk_journey", "fk_region_id", "dt_start_local_at")
    first = own.groupBy("id_driver").agg(F.min(start).alias("_f"))
    begun = F.col("_f.tm_start_utc_at")
    active = (
        own.select("id_driver", "tm_start_utc_at")
        .join(first, "id_driver")
        .groupBy("id_driver", "_f")
        .agg(
            F.count_if(F.col("tm_start_utc_at") < add_days(begun, days)).alias("_early"),
            F.count_if((F.col("tm_start_utc_at") >= add_days(begun, days - last_days)) & (F.col("tm_start_utc_at") < add_days(begun, days))).alias("_last"),
        )
        .select("id_driver", F.col("_f.fk_region_id").alias("fk_region_id"), monday_of(F.col("_f.dt_start_local_at")).alias("cohort_week"), "_early", "_last")
    )
    referred = enrolment.participant_cohort(t.referral_participants).select(F.col("applicant_id").alias("id_driver"), F.lit("referred").alias("_source"))
    return (
        active.join(referred, "id_driver", "left")
        .join(progress.region_zones(t).select("fk_region_id", "region_id"), "fk_region_id", "left")
        .groupBy("region_id", "cohort_week", F.coalesce("_source", F.lit("organic")).alias("source"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("drivers"),
            F.sum("_early").cast("bigint").alias("dropoffs_28d"),
            F.count_if(F.col("_last") > 0).cast("bigint").alias("retained"),
        )
    )


def unenrolled_referrals(t: Tables, candidates: DataFrame, as_of) -> DataFrame:
    """Why each applicant with a valid invitation code is not in the programme.

    ``candidates`` are the rows the next enrolment takes up.  The first reason that holds is given:
    ``not_driver``, ``due`` (enrolled by the next run), ``no_dropoff``, ``no_email``, ``no_terms``, ``later``
    (too recent) or ``missed`` (should have been enrolled by an earlier run).
    """
    enrolled = enrolment.participant_cohort(t.referral_participants)
    valid = quality.invitation_code_resolution(t).filter(F.col("outcome") == "valid").select("sk_applicantdetail", "applicant_id")
    open_ = valid.join(enrolled, "applicant_id", "left_anti")

    drivers = t.ops_dim_driver.select(
        F.col("sk_driver").alias("fk_driver_id"), F.col("id_driver").alias("applicant_id"), F.col("fk_applicant_id").alias("sk_applicantdetail")
    )
    first = (
        t.ops_fac_journey_min_do_driver.join(drivers.join(open_, ["applicant_id", "sk_applicantdetail"], "left_semi"), "fk_driver_id")
        .groupBy("sk_applicantdetail")
        .agg(F.min(F.struct("tm_start_local_at", "sk_journey")).alias("_f"))
        .select("sk_applicantdetail", F.col("_f.sk_journey").alias("sk_journey"))
    )
    where = (
        t.ops_fac_journey.select("sk_journey", "fk_region_id", "dt_start_local_at")
        .join(first.select("sk_journey"), "sk_journey", "left_semi")
        .groupBy("sk_journey")
        .agg(F.min(F.struct("dt_start_local_at", "fk_region_id")).alias("_j"))
        .select("sk_journey", "_j.*")
        .join(progress.region_zones(t).select("fk_region_id", "region_id"), "fk_region_id", "left")
    )
    located = first.join(where, "sk_journey", "left").select(
        "sk_applicantdetail", F.lit(True).alias("_drove"), F.col("region_id").alias("first_do_region_id"), F.col("dt_start_local_at").alias("first_do_local_date")
    )
    marks = {
        "_due": candidates.select("applicant_id"),
        "_mail": t.ops_dim_user.filter(F.col("ds_email").isNotNull()).select(F.col("id_user").alias("applicant_id")),
    }
    rows = open_.join(located, "sk_applicantdetail", "left")
    for name, ids in marks.items():
        rows = rows.join(ids.distinct().withColumn(name, F.lit(True)), "applicant_id", "left")
    current = terms.current_terms(t.referral_region_config, as_of).select(F.col("region_id").alias("first_do_region_id"), F.lit(True).alias("_terms"))
    reason = (
        F.when(F.col("applicant_id").isNull(), "not_driver")
        .when(F.col("_due"), "due")
        .when(F.col("_drove").isNull(), "no_dropoff")
        .when(F.col("_mail").isNull(), "no_email")
        .when(F.col("_terms").isNull(), "no_terms")
        .when(F.col("first_do_local_date") >= as_of_date(as_of), "later")
        .otherwise("missed")
    )
    return rows.join(current, "first_do_region_id", "left").select("sk_applicantdetail", "applicant_id", "first_do_region_id", "first_do_local_date", reason.alias("reason"))
