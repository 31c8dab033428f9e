"""Runnable referral-graph plans: ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from padrino.operators import graph
from padrino.plans.state import current_tables


def referral_tree_metrics(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Direct referrals, descendants and depth per referrer."""
    return graph.referral_tree_metrics(current_tables(spark, base_dir, state_dir).referral_participants)
