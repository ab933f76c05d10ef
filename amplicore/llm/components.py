"""Connected components of a table of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amplicore.session import materialize, work_folder


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links(a, b)``; the component is its smallest node.

    Each round joins every larger neighbour, then every smaller one, to the
    smallest node around; the number of rounds grows with the logarithm of
    the longest path. Each round is written to the shared checkpoint folder,
    so no round is computed twice and a lost executor costs no earlier round.
    Links to itself, repeated links and both directions of one are harmless;
    links with a null end are left out.
    """
    folder = work_folder(links.sparkSession, "components")
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & links["a"].isNotNull() & links["b"].isNotNull())
    edges = materialize(edges.where("a > b").distinct(), folder, "round-0")
    state, turn = _state(edges), 0
    while True:
        turn += 1
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
        edges = materialize(smaller.union(least.select("a", F.col("m").alias("b"))).distinct(), folder, f"round-{turn}")
        before, state = state, _state(edges)
        if state == before:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _state(edges: DataFrame) -> tuple:
    """Number and order-free checksum of the edges."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1000003)).first())
