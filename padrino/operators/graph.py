"""Referral chains: how far each referrer's invitations reach.

The referral graph is walked breadth-first with joins: each round extends
every (root, node) frontier pair by one edge, drops pairs already reached
(an anti-join, so cycles end the walk) and keeps the new ones.  Rounds run
until no pair is new, however deep, so the number of Spark jobs follows the depth of the
deepest chain, not the number of users.  The reached pairs are written to
the checkpoint folder every round, which keeps the plan small and lets a
lost executor recompute only the last round.  The output needs, per
referrer, the count of distinct users it reaches, so the reached pairs are
the minimum state; they are aggregated per referrer at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padrino.session import work_dir


def referral_edges(participants: DataFrame) -> DataFrame:
    """Distinct (referrer, applicant) edges, both present and different."""
    return (
        participants.select(F.col("godfather_id").alias("src"), F.col("applicant_id").alias("dst"))
        .filter(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .distinct()
    )


def reachable_pairs(edges: DataFrame) -> DataFrame:
    """(root, node, dist): every user reachable from each referrer with its BFS distance."""
    frontier = edges.select(F.col("src").alias("root"), F.col("dst").alias("node"), F.lit(1).alias("dist"))
    frontier = frontier.checkpoint(eager=True)
    reached = frontier
    while True:
        step = (
            frontier.join(edges, frontier.node == edges.src)
            .select("root", F.col("dst").alias("node"), (F.col("dist") + 1).alias("dist"))
            .filter(F.col("node") != F.col("root"))
            .join(reached.select("root", "node"), ["root", "node"], "left_anti")
            .groupBy("root", "node")
            .agg(F.min("dist").alias("dist"))
            .checkpoint(eager=True)
        )
        if step.isEmpty():
            return reached
        reached = reached.unionByName(step)
        frontier = step


def referral_tree_metrics(participants: DataFrame) -> DataFrame:
    """Direct referrals, all descendants and tree depth per referrer."""
    work_dir(participants.sparkSession)
    edges = referral_edges(participants).checkpoint(eager=True)
    direct = edges.groupBy(F.col("src").alias("godfather_id")).agg(F.count(F.lit(1)).cast("bigint").alias("direct"))
    reach = reachable_pairs(edges).groupBy(F.col("root").alias("godfather_id")).agg(
        F.count(F.lit(1)).cast("bigint").alias("descendants"), F.max("dist").cast("int").alias("depth")
    )
    return direct.join(reach, "godfather_id")
