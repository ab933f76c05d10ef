"""Manifest digests and proofs against a plain tree, on made-up rows."""

import zlib
from hashlib import sha256

import numpy as np
import pytest

from amplicore.llm import merkle


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root of the leaves, and for each the digests of its neighbours on the way up."""
    level, at, proofs = list(leaves), list(range(len(leaves))), [""] * len(leaves)
    while len(level) > 1:
        for i, k in enumerate(at):
            run = range(k // 8 * 8, min(k // 8 * 8 + 8, len(level)))
            proofs[i] += "".join(level[j] for j in run if j != k)
        level, at = [h(*level[i:i + 8]) for i in range(0, len(level), 8)], [k // 8 for k in at]
    return level[0], proofs


def plain_manifest(rows):
    """(doc_id, leaf) -> subroot, root, digest of the proof, verified."""
    def leaf(r):
        return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r))
    groups = {}
    for r in rows:
        groups.setdefault(r[2], []).append(r)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for g in names:
        groups[g].sort(key=lambda r: (r[0] is not None, r[0], leaf(r)))
        trees[g] = plain_tree([leaf(r) for r in groups[g]])
    root, above = plain_tree([trees[g][0] for g in names])
    out = []
    for g, rest in zip(names, above):
        for r, proof in zip(groups[g], trees[g][1]):
            same = r[0] is None or zlib.crc32(str(r[0]).encode()) % 3 or r[4] is None or not any("A" <= c <= "Z" for c in r[4])
            out.append((r[0], leaf(r), trees[g][0], root, h(proof + rest), bool(same)))
    return sorted(out, key=str)


def found(df):
    return sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in df.collect()), key=str)


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, size int"


@pytest.mark.parametrize("n", [0, 1, 9, 700])
def test_every_row_has_the_proof_of_a_plain_tree(spark, scratch, n):
    langs = [None, "en", "en", "en", "en", "de", "é", ""] + [f"x{i}" for i in range(12)]
    rows = [(i * 3, None if i % 7 == 0 else "Srç", langs[i % len(langs)] if i < 150 else "en", None if i % 11 == 0 else i, [None, "", "Text É", "low"][i % 4]) for i in range(n)]
    rows += rows[:2]  # repeated rows are leaves of their own
    spark.createDataFrame([(*r, "own", 1) for r in rows], SCHEMA).repartition(5).write.parquet(f"{scratch}/documents.parquet")
    assert found(merkle.document_proofs(spark, scratch)) == (plain_manifest(rows) if rows else [])


def test_some_rows_are_proved_from_the_fewest_nodes(spark):
    rows = spark.createDataFrame([(i, "a" if i % 5 else "b", h(str(i))) for i in range(600)], "id long, group string, leaf string")
    manifest = merkle.Manifest(rows, ["id"])
    every = {r.id: r for r in manifest.prove().collect()}
    some = manifest.prove(manifest.leaves.where("id % 37 = 0")).collect()
    assert len(some) == 17 and all(r == every[r.id] for r in some)
    wrong = {r.id: r for r in manifest.prove(manifest.leaves.selectExpr("*", "if(id % 2 = 0, sha2('other', 256), null) AS claimed")).collect()}
    assert all((r.folded_root == r.root) == bool(i % 2) and r.proof == every[i].proof for i, r in wrong.items())


def test_missing_nodes_are_those_that_do_not_follow():
    for size, known in [(1, [0]), (8, [3]), (9, [8]), (100, [0, 1, 2, 3, 4, 5, 6, 7]), (100, [5, 50, 99])]:
        follows, level, width = {(0, i) for i in known}, 0, size
        needed = merkle.missing_nodes(size, np.array(known))
        assert not follows & set(needed) and len(set(needed)) == len(needed)
        follows |= set(needed)
        while width > 1:
            for above in range(-(-width // 8)):
                run = {(level, i) for i in range(above * 8, min(above * 8 + 8, width))}
                assert run <= follows or not run & follows  # never a node that no proof needs
                if run <= follows:
                    assert (level + 1, above) not in follows
                    follows.add((level + 1, above))
            level, width = level + 1, -(-width // 8)
        assert (level, 0) in follows
