"""Runnable model and scoring plans: ``(spark, base_dir, **params) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from padrino.operators import models
from padrino.plans.state import current_tables


def achievement_propensity(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Probability that each on-time participant reaches its goal."""
    return models.achievement_propensity(current_tables(spark, base_dir, state_dir).referral_participants)


def dropoff_forecast(spark: SparkSession, base_dir: str, horizon: int = 7, state_dir: str | None = None) -> DataFrame:
    """Completed journeys per region for each of the next ``horizon`` local days."""
    return models.seasonal_forecast(models.daily_dropoffs(current_tables(spark, base_dir, state_dir)), horizon)


def referral_fraud_score(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per-referrer score of likely gamed referrals."""
    t = current_tables(spark, base_dir, state_dir)
    return models.referral_fraud_score(t, t.referral_participants)


def referrer_segments(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Behaviour segment per referrer."""
    t = current_tables(spark, base_dir, state_dir)
    return models.referrer_segments(t, t.referral_participants)
