"""Runnable approximate-statistics plans: ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from padrino.operators import sketches
from padrino.plans.state import current_tables


def approx_distinct_drivers_by_region_day(spark: SparkSession, base_dir: str,
                                          state_dir: str | None = None) -> DataFrame:
    """Estimated distinct active drivers per region and local day."""
    return sketches.approx_distinct_drivers_by_region_day(current_tables(spark, base_dir, state_dir))


def approx_dropoff_quantiles(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Approximate quantiles of completed journeys per active driver, per region."""
    return sketches.approx_dropoff_quantiles(current_tables(spark, base_dir, state_dir))


def approx_heavy_referrers(spark: SparkSession, base_dir: str, min_share: float = 0.005,
                           state_dir: str | None = None) -> DataFrame:
    """Invitation codes typed by a large share of applications."""
    return sketches.approx_heavy_referrers(current_tables(spark, base_dir, state_dir).lgt_fac_applicantdetail, min_share)
