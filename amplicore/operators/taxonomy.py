"""Taxonomy from a reference tree: nearest labelled ancestor, common lineage.

Inputs are a tree as edges ``(node_id, parent_id)``, lineages of labelled
tips ``(node_id, lineage)`` with ranks joined by ``'; '``, and placements
``(seq_id, node_id)`` of query sequences on tree nodes. For each placed
sequence we climb from its node to the nearest ancestor (itself included)
with labelled tips below it and give the ranks that all those tips share,
from the top rank down to the first disagreement.

Climbing is an iterated self-join on the edges that doubles the distance
reached each time, started only from the nodes of interest (labelled tips and
placements), so the closure holds one row per such node and ancestor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANK_SEPARATOR = "; "


def ancestors(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node_id, ancestor_id, distance)`` for each start node and every ancestor, itself at 0.

    Each round doubles the distance reached, so trees of any depth take a few
    rounds. Each is checkpointed, so none is computed twice. Start nodes on or
    below a cycle of parents have no root and are left out.
    """
    jumps = edges.where(F.col("parent_id").isNotNull()).select(F.col("node_id").alias("ancestor_id"), F.col("parent_id").alias("next_id")).checkpoint()
    closure = starts.select("node_id", F.col("node_id").alias("ancestor_id"), F.lit(0).alias("distance")).checkpoint()
    reach, size = 1, jumps.count()
    while not jumps.isEmpty():
        if reach > size:
            return closure.join(jumps.select(F.col("ancestor_id").alias("node_id")), "node_id", "left_anti")
        further = closure.join(jumps, "ancestor_id").select("node_id", F.col("next_id").alias("ancestor_id"), (F.col("distance") + reach).alias("distance"))
        closure = closure.union(further).checkpoint()
        jumps = jumps.join(jumps.select(F.col("ancestor_id").alias("next_id"), F.col("next_id").alias("after_id")), "next_id").select(
            "ancestor_id", F.col("after_id").alias("next_id")).checkpoint()
        reach *= 2
    return closure


def common_lineages(closure: DataFrame, tips: DataFrame) -> DataFrame:
    """``(ancestor_id, n_tips, lineage)``: ranks shared by all labelled tips under each ancestor."""
    under = closure.join(tips.select("node_id", "lineage"), "node_id")
    n_tips = under.groupBy("ancestor_id").agg(F.count(F.lit(1)).alias("n_tips"))
    ranks = under.select("ancestor_id", F.posexplode(F.split("lineage", RANK_SEPARATOR)).alias("pos", "rank"))
    per_rank = ranks.groupBy("ancestor_id", "pos").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("rank").alias("nd"), F.first("rank").alias("rank"))
    judged = per_rank.join(n_tips, "ancestor_id").withColumn(
        "shared", (F.col("n") == F.col("n_tips")) & (F.col("nd") == 1))
    first_break = judged.groupBy("ancestor_id").agg(
        F.min(F.when(~F.col("shared"), F.col("pos"))).alias("stop"),
        F.array_sort(F.collect_list(F.when(F.col("shared"), F.struct("pos", "rank")))).alias("ranks"))
    kept = F.filter("ranks", lambda r: F.col("stop").isNull() | (r["pos"] < F.col("stop")))
    return (first_break.join(n_tips, "ancestor_id")
            .select("ancestor_id", "n_tips",
                    F.array_join(F.transform(kept, lambda r: r["rank"]), RANK_SEPARATOR).alias("lineage")))


def assign_taxonomy(placements: DataFrame, edges: DataFrame, tips: DataFrame) -> DataFrame:
    """Per placed sequence: its node, nearest labelled ancestor, tips under it and shared lineage."""
    labelled = tips.select("node_id").distinct()
    tip_closure = ancestors(labelled, edges)
    shared = common_lineages(tip_closure, tips)
    starts = placements.select("node_id").distinct()
    up = ancestors(starts, edges).join(shared, "ancestor_id")
    nearest = up.groupBy("node_id").agg(
        F.min_by(F.struct("ancestor_id", "n_tips", "lineage", "distance"), "distance").alias("a"))
    return (placements.join(nearest, "node_id", "left")
            .select("seq_id", "node_id", F.col("a.ancestor_id").alias("ancestor_id"),
                    F.col("a.distance").alias("distance"), F.col("a.n_tips").alias("n_tips"),
                    F.col("a.lineage").alias("lineage")))
