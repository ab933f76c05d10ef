"""Merkle manifest of a table: a digest per row, one root for all, and a proof for every row.

Rows are the leaves of one tree per group, and the roots of these trees are
the leaves of a last one, whose root stands for the whole table. A node is
the digest of up to ``FANOUT`` neighbours. Whoever holds the root can check a
single row with its proof: the digests of the neighbours on its way up.

The nodes are one table, keyed by tree, level and index. Proofs are made for
slices of leaves at a time: a slice works out which nodes its proofs need and
its own leaves don't give, fetches each of these once, derives the nodes that
its leaves share, and expands every row's proof from them.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from amplicore.operators.ordinals import ordinal_by_range
from amplicore.session import materialize, work_folder
from amplicore.sources.tables import read_table

#: Neighbours that one node of the next level covers.
FANOUT = 8
#: Leaves whose proofs one task expands together, on average.
SLICE_LEAVES = 4096
#: Name of the tree over the roots of all groups; groups are named by ``_tree``.
TOP = "top"

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Columns that a proof adds to a leaf.
PROOF = ("subroot", "root", "proof", "folded_root")


def digest(fields: list[Column]) -> Column:
    """SHA-256 of a row: each value as its length in UTF-8 bytes, a colon and itself; a null as a dash."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _tree(group: Column) -> Column:
    """Name of a group's tree: sorts like the groups, null first, and never equals ``TOP``."""
    return F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))


def _hash(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


# ------------------------------------------------------------ building

def place_leaves(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add to ``leaves(tree, leaf, ...)`` the place of each: ``index`` in its tree and ``size`` of that tree."""
    placed = ordinal_by_range(leaves, ["tree"], [*order, "leaf"], "index")
    return placed.join(placed.groupBy("tree").agg(F.count(F.lit(1)).alias("size")), "tree")


def tree_nodes(leaves: DataFrame, folder: str | None, name: str) -> DataFrame:
    """Nodes ``(tree, level, index, size, hash)`` of every tree; level 0 are the leaves, ``size`` counts a level's nodes.

    Each level is written before the next is made from it and holds an eighth
    of its nodes, so the number of levels grows with the logarithm of the rows.
    """
    levels = [leaves.select("tree", F.lit(0).alias("level"), "index", "size", F.col("leaf").alias("hash"))]
    while not (below := levels[-1].where("size > 1")).isEmpty():
        run = F.transform(F.array_sort(F.collect_list(F.struct("index", "hash"))), lambda n: n["hash"])
        above = below.groupBy("tree", "level", "size", F.floor(F.col("index") / FANOUT).alias("above")).agg(F.sha2(F.array_join(run, ""), 256).alias("hash"))
        levels.append(materialize(above.select("tree", (F.col("level") + 1).alias("level"), F.col("above").alias("index"),
                                               F.ceil(F.col("size") / FANOUT).alias("size"), "hash"), folder, f"{name}-{len(levels)}"))
    return reduce(DataFrame.union, levels)


# ------------------------------------------------------------ proving

def missing_nodes(size: int, known: np.ndarray) -> list[tuple[int, int]]:
    """(level, index) of the fewest nodes that prove the ``known`` leaves of a tree with ``size`` leaves.

    These are the neighbours, on every level, that don't follow from the known leaves.
    """
    found, level, known = [], 0, np.unique(known)
    while size > 1:
        above = np.unique(known // FANOUT)
        runs = (above[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        found += [(level, int(i)) for i in np.setdiff1d(runs[runs < size], known, assume_unique=True)]
        known, size, level = above, -(-size // FANOUT), level + 1
    return found


class PartialTree:
    """The part of a tree that proofs of some leaves need, from these leaves and the fetched nodes."""

    def __init__(self, size: int, leaves: dict[int, str], fetched: dict[tuple[int, int], str]):
        self.sizes, self.levels = [size], [dict(leaves)]
        for (level, index), node in fetched.items():
            while len(self.levels) <= level:
                self.levels.append({})
            self.levels[level][index] = node
        known = set(leaves)
        while self.sizes[-1] > 1:
            level, known = len(self.sizes) - 1, {i // FANOUT for i in known}
            if len(self.levels) == level + 1:
                self.levels.append({})
            for i in known:
                self.levels[level + 1][i] = _hash([self.levels[level][j] for j in self._run(level, i)])
            self.sizes.append(-(-self.sizes[-1] // FANOUT))
        self.root = self.levels[len(self.sizes) - 1][0]
        self._above: dict[tuple[int, int], str] = {}

    def _run(self, level: int, above: int) -> range:
        return range(above * FANOUT, min((above + 1) * FANOUT, self.sizes[level]))

    def siblings(self, index: int, level: int = 0) -> str:
        """Digests of the neighbours from a node up to the root; what several leaves share is joined once."""
        if level == len(self.sizes) - 1:
            return ""
        above = index // FANOUT
        rest = self._above.get((level + 1, above))
        if rest is None:
            rest = self._above[level + 1, above] = self.siblings(above, level + 1)
        return "".join(self.levels[level][j] for j in self._run(level, above) if j != index) + rest

    def fold(self, index: int, node: str) -> str:
        """The root that follows if ``node`` stood at leaf ``index``."""
        for level in range(len(self.sizes) - 1):
            above = index // FANOUT
            node = _hash([node if j == index else self.levels[level][j] for j in self._run(level, above)])
            index = above
        return node


def _slices(table: pa.Table) -> dict[str, np.ndarray]:
    """Row numbers of each tree in a slice of leaves."""
    rows = defaultdict(list)
    for i, tree in enumerate(table["tree"].to_pylist()):
        rows[tree].append(i)
    return {tree: np.array(i) for tree, i in rows.items()}


def _needed(table: pa.Table) -> pa.Table:
    """Coordinates of all nodes that the proofs of a slice need and its leaves don't give."""
    index, size, top_index, top_size = (table[c].to_numpy() for c in ("index", "size", "top_index", "top_size"))
    found, trees = [], _slices(table)
    for tree, rows in trees.items():
        found += [(tree, *node) for node in missing_nodes(int(size[rows[0]]), index[rows])]
    tops = np.array([top_index[rows[0]] for rows in trees.values()])
    found += [(TOP, *node) for node in missing_nodes(int(top_size[0]), tops)]
    # the roots of the slice's own trees follow from their leaves
    tree, level, at = zip(*found) if found else ((), (), ())
    return pa.table({"slice": pa.array([table["slice"][0].as_py()] * len(found), pa.int64()), "tree": pa.array(tree, pa.string()),
                     "level": pa.array(level, pa.int32()), "index": pa.array(at, pa.int64())})


def _expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """Proof and recomputed root of every leaf of a slice."""
    nodes = defaultdict(dict)
    for tree, level, at, node in zip(*(fetched[c].to_pylist() for c in ("tree", "level", "index", "hash"))):
        nodes[tree][level, at] = node
    index, size, top_index = (leaves[c].to_pylist() for c in ("index", "size", "top_index"))
    leaf, claimed = leaves["leaf"].to_pylist(), leaves["claimed"].to_pylist()
    trees = {tree: (rows, PartialTree(size[rows[0]], {index[i]: leaf[i] for i in rows}, nodes[tree])) for tree, rows in _slices(leaves).items()}
    top = PartialTree(leaves["top_size"][0].as_py(), {top_index[rows[0]]: tree.root for rows, tree in trees.values()}, nodes[TOP])
    out = [None] * len(leaf)
    for rows, tree in trees.values():
        at = top_index[rows[0]]
        above = top.siblings(at)
        for i in rows:
            out[i] = tree.root, top.root, tree.siblings(index[i]) + above, top.fold(at, tree.fold(index[i], claimed[i]))
    subroot, root, proof, folded = zip(*out)
    leaves = leaves.drop_columns(["slice", "claimed"])
    return pa.table([*leaves.columns, *(pa.array(c, pa.string()) for c in (subroot, root, proof, folded))], [*leaves.column_names, *PROOF])


class Manifest:
    """Trees over the rows of a table, one per group, kept as tables in the shared checkpoint folder.

    ``rows`` must have the columns ``group``, ``leaf`` (a digest in lowercase
    hexadecimal) and those of ``order``; others are kept, but for ones named like
    the columns that the manifest adds, which are replaced. In a group leaves
    stand in ascending ``order``, nulls first, then by digest. Groups stand in
    ascending order of their UTF-8 bytes, null first. A tree with one leaf is
    that leaf. Repeated rows are leaves of their own. An empty table has no root.
    """

    def __init__(self, rows: DataFrame, order: list[str]):
        folder = work_folder(rows.sparkSession, "manifest")
        leaves = materialize(place_leaves(rows.withColumn("tree", _tree(F.col("group"))), order), folder, "leaves")
        nodes = tree_nodes(leaves, folder, "level")
        roots = nodes.where("size = 1").select(F.lit(TOP).alias("tree"), F.col("tree").alias("of"), F.col("hash").alias("leaf"))
        roots = materialize(place_leaves(roots, ["of"]), folder, "roots")
        #: Every leaf with its place in its tree and that tree's place in the last one.
        self.leaves = leaves.join(roots.select(F.col("of").alias("tree"), F.col("index").alias("top_index"), F.col("size").alias("top_size")), "tree")
        #: ``(tree, level, index, size, hash)`` of every node.
        self.nodes = nodes.union(tree_nodes(roots, folder, "top"))

    def prove(self, leaves: DataFrame | None = None) -> DataFrame:
        """Proofs of all ``leaves``, or of some: any rows of the manifest's own ``leaves``.

        A column ``claimed`` may hold the digest that a row has now, to be
        checked against the manifest; without it, or where it is null, the
        row's own digest is checked. Returns the leaves with ``subroot``, their
        tree's root; ``root``; ``proof``, the digests of the neighbours, level by
        level up to the root and from left to right, joined; and
        ``folded_root``, what follows from the claimed digest and the proof.
        """
        leaves = self.leaves if leaves is None else leaves
        own = F.coalesce("claimed", "leaf") if "claimed" in leaves.columns else F.col("leaf")
        pools = F.ceil(F.lit(self.leaves.count()) / SLICE_LEAVES)
        by = F.when(F.col("size") > SLICE_LEAVES, F.xxhash64("tree", F.floor(F.col("index") / SLICE_LEAVES))).otherwise(F.pmod(F.xxhash64("tree"), pools))
        work = leaves.withColumns({"slice": by, "claimed": own})
        needed = work.select("slice", "tree", "index", "size", "top_index", "top_size").groupBy("slice").applyInArrow(_needed, "slice long, tree string, level int, index long")
        fetched = needed.join(self.nodes, ["tree", "level", "index"]).select("slice", "tree", "level", "index", "hash")
        schema = StructType([f for f in work.schema if f.name not in ("slice", "claimed")] + [StructField(c, StringType()) for c in PROOF])
        return work.groupBy("slice").cogroup(fetched.groupBy("slice")).applyInArrow(_expand, schema)


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of ``documents`` with one tree per language, and a check of every row against it.

    As a trial of the check, the texts of a third of the rows, chosen by a
    checksum of their id, are lower-cased first: ``verified`` tells which rows
    still fit the manifest's root. Null values are part of a row's digest.
    """
    docs = read_table(spark, data_dir, "documents")
    changed = [F.translate("text", _UPPER, _LOWER) if c == "text" else F.col(c) for c in LEAF_FIELDS]
    rows = docs.select("doc_id", F.col("lang").alias("group"), digest([F.col(c) for c in LEAF_FIELDS]).alias("leaf"),
                       F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, digest(changed)).alias("claimed"))
    return Manifest(rows, ["doc_id"]).prove().select(
        "doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
