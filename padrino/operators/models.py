"""Learned and rule-based scores for the programme.

* achievement propensity: logistic regression (Spark ML, distributed
  L-BFGS) over what is known when a participant enrols -- its frozen terms,
  the hour and weekday of its first drop-off and its referrer's earlier
  record.  Outcomes of a row are never among its own features.
* drop-off forecast: per region, the weekday pattern of the last four weeks
  scaled by the region's recent level.
* referral fraud score and referrer segments: interpretable rules over
  per-referrer aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from padrino.functions.text import norm_key
from padrino.operators import graph, progress
from padrino.sources.tables import Tables

FEATURES = [
    "f_goal",
    "f_weeks",
    "f_goal_per_week",
    "f_log_referrer_amount",
    "f_log_applicant_amount",
    "f_hour",
    "f_weekend",
    "f_referrer_prior",
    "f_referrer_prior_rate",
]


def outcome_label(p: DataFrame) -> Column:
    """1 achieved, 0 failed, NULL while the outcome is still open."""
    reached = F.col("do_num") >= F.col("conditions_required_do")
    won = (F.col("state") == "achieved") | F.col("bonus_request_id").isNotNull() | F.coalesce(reached, F.lit(False))
    lost = (F.col("state") == "expired") | (F.col("state").isin("clear", "obsolete") & ~F.coalesce(reached, F.lit(False)))
    return F.when(won, F.lit(1.0)).when(lost, F.lit(0.0))


def referrer_record(p: DataFrame) -> DataFrame:
    """Per (referrer, enrolment stamp): referrals and wins enrolled strictly earlier.

    A running window over all of a referrer's referrals would put a very
    widely shared referrer in one task.  The prefix is split instead: a
    running sum over the referrer's days (one row per day) plus a running
    sum within the day, both over pre-aggregated rows.
    """
    won = F.coalesce(F.col("label"), F.lit(0.0))
    per_stamp = (
        p.groupBy("godfather_id", "created_at_utc")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(won).alias("_w"))
        .withColumn("_day", F.to_date("created_at_utc"))
    )
    per_day = per_stamp.groupBy("godfather_id", "_day").agg(F.sum("_n").alias("_dn"), F.sum("_w").alias("_dw"))
    before_day = Window.partitionBy("godfather_id").orderBy(F.col("_day").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    days = per_day.select(
        "godfather_id",
        "_day",
        F.coalesce(F.sum("_dn").over(before_day), F.lit(0)).alias("_bn"),
        F.coalesce(F.sum("_dw").over(before_day), F.lit(0.0)).alias("_bw"),
    )
    before_stamp = Window.partitionBy("godfather_id", "_day").orderBy(
        F.col("created_at_utc").asc_nulls_last()
    ).rowsBetween(Window.unboundedPreceding, -1)
    within = per_stamp.select(
        "godfather_id",
        "created_at_utc",
        "_day",
        F.coalesce(F.sum("_n").over(before_stamp), F.lit(0)).alias("_in"),
        F.coalesce(F.sum("_w").over(before_stamp), F.lit(0.0)).alias("_iw"),
    )
    return within.join(days, ["godfather_id", "_day"]).select(
        F.col("godfather_id").alias("_g"),
        F.col("created_at_utc").alias("_c"),
        (F.col("_bn") + F.col("_in")).alias("_prior_n"),
        (F.col("_bw") + F.col("_iw")).alias("_prior_won"),
    )


def enrolment_features(participants: DataFrame) -> DataFrame:
    """Features known at enrolment for every participant row, plus its label."""
    p = participants.withColumn("label", outcome_label(participants))
    record = referrer_record(p)
    p = p.join(
        record, F.col("godfather_id").eqNullSafe(F.col("_g")) & F.col("created_at_utc").eqNullSafe(F.col("_c")), "left"
    )
    prior_n, prior_won = F.col("_prior_n"), F.col("_prior_won")
    goal = F.coalesce(F.col("conditions_required_do"), F.lit(0)).cast("double")
    weeks = F.greatest(F.coalesce(F.col("conditions_week_num"), F.lit(1)), F.lit(1)).cast("double")
    return p.select(
        "applicant_id",
        "dateline_dttm",
        "state",
        "label",
        "created_at_utc",
        goal.alias("f_goal"),
        weeks.alias("f_weeks"),
        (goal / weeks).alias("f_goal_per_week"),
        F.log1p(F.greatest(F.coalesce("conditions_amount_granted_godfather", F.lit(0)), F.lit(0))).alias("f_log_referrer_amount"),
        F.log1p(F.greatest(F.coalesce("conditions_amount_granted_applicant", F.lit(0)), F.lit(0))).alias("f_log_applicant_amount"),
        F.coalesce(F.hour("first_do_local_dttm"), F.lit(12)).cast("double").alias("f_hour"),
        F.coalesce(F.dayofweek("first_do_local_dttm").isin(1, 7), F.lit(False)).cast("double").alias("f_weekend"),
        F.coalesce(prior_n, F.lit(0)).cast("double").alias("f_referrer_prior"),
        F.when(prior_n > 0, prior_won / prior_n).otherwise(F.lit(0.5)).alias("f_referrer_prior_rate"),
    )


def fit_propensity(train: DataFrame, max_iter: int = 100, reg: float = 0.01):
    """Fit the logistic model on labelled feature rows."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features"),
            LogisticRegression(labelCol="label", featuresCol="features", maxIter=max_iter, regParam=reg),
        ]
    )
    return pipeline.fit(train)


def score(model, rows: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    return model.transform(rows).withColumn("p_achieve", vector_to_array("probability")[1])


def achievement_propensity(participants: DataFrame) -> DataFrame:
    """Probability that each on-time participant reaches its goal."""
    feats = enrolment_features(participants)
    train = feats.filter((F.col("label") == 1) | (F.col("label").isNotNull() & (F.col("state") != "on_time")))
    model = fit_propensity(train)
    open_rows = feats.filter(F.col("state") == "on_time")
    first = Window.partitionBy("applicant_id", "dateline_dttm").orderBy(F.col("created_at_utc").asc_nulls_last(), *[F.col(c) for c in FEATURES])
    one = open_rows.withColumn("_rn", F.row_number().over(first)).filter(F.col("_rn") == 1).drop("_rn")
    return score(model, one).select("applicant_id", "dateline_dttm", F.col("p_achieve").cast("double").alias("p_achieve"))


def daily_dropoffs(t: Tables) -> DataFrame:
    """Completed journeys per (region, local date), each journey once, zero days filled in."""
    counts = (
        progress.completed_journeys(t, ["sk_journey", "fk_region_id", "dt_start_local_at"])
        .filter(F.col("dt_start_local_at").isNotNull())
        .join(progress.region_zones(t), "fk_region_id")
        .groupBy("region_id", F.col("dt_start_local_at").alias("local_date"))
        .agg(F.count_distinct("sk_journey").cast("double").alias("y"))
    )
    last = counts.agg(F.max("local_date")).first()[0]
    span = counts.groupBy("region_id").agg(F.min("local_date").alias("lo"))
    days = span.select("region_id", F.explode(F.sequence("lo", F.lit(last))).alias("local_date"))
    return days.join(counts, ["region_id", "local_date"], "left").select(
        "region_id", "local_date", F.coalesce("y", F.lit(0.0)).alias("y")
    )


def seasonal_forecast(history: DataFrame, horizon: int = 7, weeks: int = 4) -> DataFrame:
    """Forecast each region's next ``horizon`` days from its weekly pattern and recent level.

    The weekday pattern is the mean of the last ``weeks`` same weekdays; it is
    scaled by the region's recent level -- the mean of its last 7 days over
    the mean of its last ``7 * weeks`` days -- so a growing or shrinking
    region is not forecast at its old volume.  One small window per
    (region, future day) picks the lags; everything else is aggregation.
    """
    last_day = history.agg(F.max("local_date")).first()[0]
    last = F.lit(last_day)
    regions = history.select("region_id").distinct()
    future = regions.select(
        "region_id",
        F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon))).alias("local_date"),
        last.alias("last"),
    )
    lags = future.select(
        "region_id",
        "local_date",
        "last",
        F.explode(F.sequence(F.lit(1), F.lit(weeks + horizon // 7 + 1))).alias("k"),
    ).withColumn("hist_date", F.date_sub("local_date", F.col("k") * 7)).filter(F.col("hist_date") <= F.col("last"))
    rank = F.row_number().over(Window.partitionBy("region_id", "local_date").orderBy("k"))
    picked = lags.withColumn("_r", rank).filter(F.col("_r") <= weeks)
    pattern = (
        picked.join(history.withColumnRenamed("local_date", "hist_date"), ["region_id", "hist_date"], "left")
        .groupBy("region_id", "local_date")
        .agg(F.coalesce(F.avg("y"), F.lit(0.0)).alias("_pattern"))
    )
    age = F.datediff(last, F.col("local_date"))
    level = history.groupBy("region_id").agg(
        F.avg(F.when(age < 7, F.col("y"))).alias("_recent"),
        F.avg(F.when(age < 7 * weeks, F.col("y"))).alias("_base"),
    )
    ratio = F.when(F.col("_base") > 0, F.coalesce(F.col("_recent"), F.lit(0.0)) / F.col("_base")).otherwise(F.lit(1.0))
    return pattern.join(level, "region_id").select(
        "region_id", "local_date", F.greatest(F.col("_pattern") * ratio, F.lit(0.0)).alias("forecast")
    )


def referrer_activity(t: Tables, participants: DataFrame) -> DataFrame:
    """Per referrer: referrals, successes, strange share of referred drivers' drop-offs and timing."""
    p = participants.filter(F.col("godfather_id").isNotNull())
    success = (F.col("state") == "achieved") | F.col("bonus_request_id").isNotNull()
    base = p.groupBy("godfather_id").agg(
        F.count_distinct("applicant_id").alias("referrals"),
        F.count_distinct(F.when(success, F.col("applicant_id"))).alias("successes"),
        F.avg(
            F.timestamp_diff("HOUR", F.col("first_do_local_dttm"), F.col("created_at_utc"))
        ).alias("hours_to_enrol"),
    )
    keys = p.select("applicant_id", "godfather_id").distinct()
    journeys = progress.participant_journeys(t, keys.select("applicant_id")).join(
        progress.strange_journeys(t, "pricing").withColumn("_s", F.lit(True)), "sk_journey", "left"
    )
    per_applicant = journeys.groupBy("applicant_id").agg(
        F.count_distinct("sk_journey").alias("_n"),
        F.count_distinct(F.when(F.col("_s"), F.col("sk_journey"))).alias("_strange"),
    )
    strange = keys.join(per_applicant, "applicant_id").groupBy("godfather_id").agg(
        (F.sum("_strange") / F.sum("_n")).alias("strange_share")
    )
    return base.join(strange, "godfather_id", "left").withColumn(
        "strange_share", F.coalesce("strange_share", F.lit(0.0))
    )


def referral_fraud_score(t: Tables, participants: DataFrame) -> DataFrame:
    """Score in [0, 1] per referrer from four signals of gamed referrals.

    strange_share -- share of referred drivers' drop-offs priced as strange;
    reciprocal    -- the referrer was also referred by one of its applicants;
    shared_email  -- the referrer's address is held by several users;
    fast_enrol    -- applicants enrolled within a day of their first drop-off
                     on average (scripted sign-ups).
    """
    act = referrer_activity(t, participants)
    edges = graph.referral_edges(participants)
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    reciprocal = edges.join(back, ["src", "dst"], "left_semi").select(F.col("src").alias("godfather_id")).distinct()
    users = t.ops_dim_user.select("id_user", norm_key("ds_email").alias("email")).distinct()
    holders = users.filter(F.col("email").isNotNull() & (F.col("email") != "")).groupBy("email").agg(
        F.count_distinct("id_user").alias("holders")
    )
    shared = users.join(holders, "email").groupBy(F.col("id_user").alias("godfather_id")).agg(
        F.max("holders").alias("email_holders")
    )
    s = (
        act.join(reciprocal.withColumn("reciprocal", F.lit(True)), "godfather_id", "left")
        .join(shared, "godfather_id", "left")
        .select(
            "godfather_id",
            F.col("referrals").cast("bigint").alias("referrals"),
            F.col("strange_share").cast("double").alias("strange_share"),
            F.coalesce("reciprocal", F.lit(False)).alias("reciprocal"),
            F.coalesce("email_holders", F.lit(1)).cast("bigint").alias("email_holders"),
            F.coalesce(F.col("hours_to_enrol") < 24, F.lit(False)).alias("fast_enrol"),
        )
    )
    score_expr = (
        F.least(F.col("strange_share") * 2, F.lit(1.0)) * 0.4
        + F.col("reciprocal").cast("double") * 0.3
        + (F.col("email_holders") > 1).cast("double") * 0.2
        + F.col("fast_enrol").cast("double") * 0.1
    )
    return s.withColumn("score", F.round(score_expr, 4))


def referrer_segments(t: Tables, participants: DataFrame) -> DataFrame:
    """Behaviour segment per referrer from volume, success rate, strange share and timing."""
    act = referrer_activity(t, participants)
    rate = F.col("successes") / F.col("referrals")
    segment = (
        F.when(F.col("strange_share") >= 0.3, F.lit("suspicious"))
        .when(F.col("referrals") >= 5, F.when(rate >= 0.5, F.lit("champion")).otherwise(F.lit("high_volume")))
        .when(F.col("successes") > 0, F.lit("converting"))
        .otherwise(F.lit("occasional"))
    )
    return act.select(
        "godfather_id",
        F.col("referrals").cast("bigint").alias("referrals"),
        F.col("successes").cast("bigint").alias("successes"),
        rate.cast("double").alias("success_rate"),
        F.col("strange_share").cast("double").alias("strange_share"),
        F.col("hours_to_enrol").cast("double").alias("hours_to_enrol"),
        segment.alias("segment"),
    )
