"""Approximate activity statistics with bounded error.

* distinct drivers per region and day: mergeable HLL sketches (``hll_sketch_agg``)
  -- one sketch per group is built map-side and merged at the shuffle, so a
  region with a third of all journeys costs one sketch, not its rows.  Small
  groups stay in the sketch's exact coupon mode.
* drop-off quantiles: ``percentile_approx`` (a Greenwald-Khanna summary per
  group) with rank error at most ``1/accuracy``.
* heavy invitation codes: one pass of partial aggregation counting
  applications per normalised code; counts are exact, which is within any
  error bound, and no code's rows are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padrino.functions.text import norm_key
from padrino.operators import progress
from padrino.sources.tables import Tables


def approx_distinct_drivers_by_region_day(t: Tables, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct active drivers per (region, local day); about 1% standard error."""
    j = (
        progress.completed_journeys(t, ["fk_driver_id", "fk_region_id", "dt_start_local_at"])
        .filter(F.col("dt_start_local_at").isNotNull())
        .join(progress.region_zones(t), "fk_region_id")
    )
    return j.groupBy("region_id", F.col("dt_start_local_at").alias("local_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("fk_driver_id", lg_config_k)).cast("double").alias("drivers_estimate")
    )


def approx_dropoff_quantiles(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of completed journeys per active driver, per region."""
    per_driver = (
        progress.completed_journeys(t, ["sk_journey", "fk_driver_id", "fk_region_id"])
        .join(progress.region_zones(t), "fk_region_id")
        .groupBy("region_id", "fk_driver_id")
        .agg(F.count_distinct("sk_journey").alias("x"))
    )
    q = F.percentile_approx("x", [0.5, 0.9, 0.99], accuracy)
    return per_driver.groupBy("region_id").agg(F.count(F.lit(1)).cast("bigint").alias("drivers"), q.alias("_q")).select(
        "region_id",
        "drivers",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def approx_heavy_referrers(applications: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Normalised invitation codes typed by at least ``min_share`` of applications."""
    apps = (
        applications.select("sk_applicantdetail", norm_key("ds_driver_invitation_code").alias("code"))
        .filter(F.col("code").isNotNull() & (F.col("code") != ""))
    )
    per_code = apps.groupBy("code").agg(F.count_distinct("sk_applicantdetail").alias("n"))
    total = apps.agg(F.count_distinct("sk_applicantdetail")).first()[0]
    return per_code.filter(F.col("n") >= F.lit(min_share * total)).select(
        "code", F.col("n").cast("double").alias("est_applications")
    )
