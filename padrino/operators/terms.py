"""Programme terms per region: current version, ties and validity intervals.

Configuration is versioned by ``created_at``; the newest stamp of a region is
in force.  All three views are hash aggregations or small per-region windows
over the configuration table, whose size follows the number of regions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from padrino.functions.time import as_of_literal

TERM_COLUMNS = [
    "required_do_num",
    "week_num_limit",
    "amount_granted_godfather",
    "amount_granted_applicant",
    "currency",
    "currency_factor",
    "tax_code",
]
CONFIG_COLUMNS = ["region_id", *TERM_COLUMNS, "created_at"]


def _stamped(config: DataFrame, as_of) -> DataFrame:
    out = config.filter(F.col("created_at").isNotNull())
    if as_of is not None:
        out = out.filter(F.col("created_at") <= as_of_literal(as_of))
    return out


def current_terms(config: DataFrame, as_of=None, keep_ties: bool = False) -> DataFrame:
    """Terms in force per region.

    Only stamped rows (and, with ``as_of``, rows stamped by then) compete.
    By default one row per region: the greatest ``created_at``, ties broken by
    the greatest term values compared left to right.  ``max`` over a struct
    compares exactly that way, so this is a single partial/final hash
    aggregate with no sort.  ``keep_ties=True`` returns every row tied for the
    newest stamp, duplicates included.
    """
    stamped = _stamped(config, as_of)
    if keep_ties:
        newest = F.max("created_at").over(Window.partitionBy("region_id"))
        return (
            stamped.withColumn("_newest", newest)
            .filter(F.col("created_at") == F.col("_newest"))
            .select(*CONFIG_COLUMNS)
        )
    best = F.max(F.struct(F.col("created_at"), *[F.col(c) for c in TERM_COLUMNS])).alias("_best")
    return stamped.groupBy("region_id").agg(best).select(
        "region_id", *[F.col(f"_best.{c}").alias(c) for c in TERM_COLUMNS], F.col("_best.created_at").alias("created_at")
    )


def terms_validity_intervals(config: DataFrame) -> DataFrame:
    """One row per (region, stamp): the winning terms and the span they were in force.

    ``valid_to`` is the region's next stamp, NULL for the version in force.
    """
    winners = (
        _stamped(config, None)
        .groupBy("region_id", "created_at")
        .agg(F.max(F.struct(*[F.col(c) for c in TERM_COLUMNS])).alias("_best"))
    )
    nxt = F.lead("created_at").over(Window.partitionBy("region_id").orderBy("created_at"))
    return winners.select(
        "region_id",
        F.col("created_at").alias("valid_from"),
        nxt.alias("valid_to"),
        *[F.col(f"_best.{c}").alias(c) for c in TERM_COLUMNS],
    )
