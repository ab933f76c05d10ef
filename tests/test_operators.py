"""Operators on small hand-made inputs: worked examples, odd rows and properties."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from amplicore.functions.text import runinfo_header, scrub
from amplicore.operators import features as feat
from amplicore.operators.ordinals import ordinal_by_range, ordinal_within, running_sums
from amplicore.operators.regression import principal_axes
from amplicore.sources.reads import file_mate, file_run, file_stage, parse_sam


def test_scrub_once_and_twice(spark):
    df = spark.createDataFrame([("depth (m)",), ("a/b|c",), ("Ünïcode:'x'",)], "tag string")
    out = {r["tag"]: (r["o"], r["t"]) for r in
           df.select("tag", scrub(F.col("tag")).alias("o"), scrub(scrub(F.col("tag"))).alias("t")).collect()}
    assert out["depth (m)"] == ("depth__leftparen_m_rightparen_", "depth_leftparen_m_rightparen_")
    assert out["a/b|c"][0] == "a_per_b_bar_c"
    assert out["Ünïcode:'x'"][0] == "Ünïcode:'x'"


def test_runinfo_headers(spark):
    df = spark.createDataFrame([("TaxID",), ("SRAStudy",), ("size_MB",), ("avgLength",), ("plain",)], "tag string")
    got = {r["tag"]: r["h"] for r in df.select("tag", runinfo_header(F.col("tag")).alias("h")).collect()}
    assert got == {"TaxID": "tax_id", "SRAStudy": "sra_study", "size_MB": "mb", "avgLength": "length",
                   "plain": "plain"}


def test_file_names(spark):
    names = ["ERR1.fastq.gz", "ERR1_2.fastq.gz", "ERR1_x.R1.fastp.fastq.gz", "ERR1.R2.filtered.fastq.gz",
             "ERR1.R1xfastpxfastq.gz", "notes.txt"]
    df = spark.createDataFrame([(n,) for n in names], "f string")
    got = {r["f"]: (r["run"], r["mate"], r["stage"]) for r in df.select(
        "f", file_run(F.col("f")).alias("run"), file_mate(F.col("f")).alias("mate"),
        file_stage(F.col("f")).alias("stage")).collect()}
    assert got["ERR1.fastq.gz"] == ("ERR1", 0, "raw")
    assert got["ERR1_2.fastq.gz"] == ("ERR1", 2, "raw")
    assert got["ERR1_x.R1.fastp.fastq.gz"] == ("ERR1", 1, "post_qc")
    assert got["ERR1.R2.filtered.fastq.gz"] == ("ERR1", 2, "non_human")
    assert got["ERR1.R1xfastpxfastq.gz"] == (None, None, None)
    assert got["notes.txt"] == (None, None, None)


def _reads(spark, rows):
    return spark.createDataFrame(rows, "run_accession string, mate int, record_no long, seq string, qual string")


def _revcomp(s):
    return s[::-1].translate(str.maketrans("ACGT", "TGCA"))


def _gathered(df):
    return "BroadcastExchange" in df._jdf.queryExecution().executedPlan().toString()


def test_ordinals_equal_row_number(spark):
    rng = np.random.default_rng(5)
    rows = [("big" if rng.random() < 0.7 else f"g{rng.integers(5)}", int(rng.integers(0, 300000)),
             "".join(rng.choice(list("ACGT"), 8))) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, o long, s string").dropDuplicates(["g", "o"])
    a = ordinal_within(df, ["g"], "o", [], "n", range_width=1000).collect()
    expected = {}
    for g in {r["g"] for r in a}:
        for i, o in enumerate(sorted(r["o"] for r in a if r["g"] == g)):
            expected[(g, o)] = i
    assert all(expected[(r["g"], r["o"])] == r["n"] for r in a)
    b = ordinal_by_range(df.dropDuplicates(["s"]), [], ["s"], "n").collect()
    assert [r["n"] for r in sorted(b, key=lambda r: r["s"].encode())] == list(range(len(b)))


def test_ordinals_of_ids_with_a_common_prefix_are_spread(spark):
    ids = [f"study-2020-sample-{i:06d}" for i in range(0, 40000, 2)]
    df = spark.createDataFrame([(None if i % 3 else "g", s) for i, s in enumerate(ids)] + [("g", None)] * 3, "g string, s string")
    found = ordinal_by_range(df, ["g"], ["s"], "n")
    for group in (None, "g"):
        rows = sorted((r for r in found.collect() if r.g == group), key=lambda r: r.n)
        assert [r.n for r in rows] == list(range(len(rows)))
        texts = [r.s or "" for r in rows]
        assert texts == sorted(texts) and texts.count("") == 3 * (group == "g")
    assert found.select("s", "n").schema["n"].dataType.typeName() == "long"


def test_running_sums_over_several_tasks(spark):
    rng = np.random.default_rng(8)
    rows = [(None if i % 4 == 0 else "g", float(v), int(n)) for i, (v, n) in enumerate(zip(rng.permutation(20000), rng.integers(0, 9, 20000)))]
    found = running_sums(spark.createDataFrame(rows, "g string, v double, n long"), ["g"], ["v"], {"total": "n"}).collect()
    for group in (None, "g"):
        own = sorted((r.v, r.n, r.total) for r in found if r.g == group)
        assert [t for *_, t in own] == np.cumsum([n for _, n, _ in own]).tolist()


def test_stratified_folds_balanced(spark):
    samples = spark.createDataFrame([("T", f"s{i}", "ab"[i % 2] if i < 23 else "c") for i in range(29)],
                                    "table_id string, sample_id string, label string")
    folds = feat.stratified_folds(samples, k=4, repeats=3, seed=13).join(samples, ["table_id", "sample_id"])
    rows = folds.collect()
    assert len(rows) == 29 * 3
    for label in "abc":
        for rep in range(3):
            sizes = [sum(1 for r in rows if r["label"] == label and r["repeat"] == rep and r["fold"] == f)
                     for f in range(4)]
            assert max(sizes) - min(sizes) <= 1
    again = feat.stratified_folds(samples.repartition(5), k=4, repeats=3, seed=13).collect()
    assert sorted(map(tuple, again)) == sorted(tuple(r[c] for c in ["table_id", "sample_id", "repeat", "fold", "cv"])
                                               for r in rows)
    assert math.isclose(len({r["cv"] for r in rows}), 12)


def test_taxonomy_nearest_labelled_ancestor(spark):
    # made-up tree:      root
    #                   /    \
    #                  a      b
    #                 / \      \
    #               t1   t2     c
    #                           |
    #                           t3 (unlabelled)
    edges = spark.createDataFrame([("root", None), ("a", "root"), ("b", "root"), ("t1", "a"), ("t2", "a"),
                                   ("c", "b"), ("t3", "c")], "node_id string, parent_id string")
    tips = spark.createDataFrame([("t1", "k__B; p__X; c__Y"), ("t2", "k__B; p__X; c__Z")],
                                 "node_id string, lineage string")
    placements = spark.createDataFrame([("q1", "a"), ("q2", "t1"), ("q3", "c"), ("q4", "t3")],
                                       "seq_id string, node_id string")
    from amplicore.operators.taxonomy import assign_taxonomy
    got = {r["seq_id"]: (r["ancestor_id"], r["distance"], r["n_tips"], r["lineage"])
           for r in assign_taxonomy(placements, edges, tips).collect()}
    assert got["q1"] == ("a", 0, 2, "k__B; p__X")
    assert got["q2"] == ("t1", 0, 1, "k__B; p__X; c__Y")
    assert got["q3"] == ("root", 2, 2, "k__B; p__X")
    assert got["q4"] == ("root", 3, 2, "k__B; p__X")


def test_template_value_examples(spark):
    from amplicore.operators.validation import validate_declared_rules, validate_sample_values
    from amplicore.sources.templates import RULE_COLUMNS, RULE_SCHEMA

    schema = RULE_SCHEMA.replace(", status string", "")
    missing = ["not collected", "not provided"]
    base = dict(template_file="t.yml", template_key="gut metagenome", type=None, allowed=None, min=None, max=None,
                min_exclusive=None, max_exclusive=None, regex=None, default=None, required=None, empty=None,
                unique=None)
    rules = [
        {**base, "field": "latitude", "branch": 1, "type": "string", "allowed": missing},
        {**base, "field": "latitude", "branch": 2, "type": "number", "min": -90.0, "max": 90.0},
        {**base, "field": "age", "branch": 0, "type": "number", "min_exclusive": 0.0},
        {**base, "field": "sample_id", "branch": 0, "type": "string", "unique": True, "required": True},
        {**base, "field": "host_taxid", "branch": 0, "type": "integer", "regex": "[0-9]+", "empty": False},
    ]
    rules_df = spark.createDataFrame([tuple(r[c] for c in RULE_COLUMNS) for r in rules], schema)
    values = spark.createDataFrame([
        ("r1", "latitude", "-12.5"), ("r2", "latitude", "100"), ("r3", "latitude", "north"),
        ("r4", "latitude", "not collected"), ("r1", "age", "0"), ("r2", "age", "3,5"),
        ("r1", "sample_id", "x"), ("r2", "sample_id", "x"), ("r3", "sample_id", "y"),
        ("r1", "host_taxid", "96O6"), ("r2", "host_taxid", " ")],
        "run_accession string, field string, value string").withColumn("template_file", F.lit("t.yml")) \
        .withColumn("study_accession", F.lit("S"))
    got = {(r["run_accession"], r["field"]): r["kind"] for r in validate_sample_values(values, rules_df).collect()}
    assert got == {("r2", "latitude"): "above_max", ("r3", "latitude"): "not_allowed",
                   ("r1", "age"): "below_min", ("r2", "age"): "not_allowed",
                   ("r1", "host_taxid"): "not_allowed", ("r2", "host_taxid"): "not_allowed"}
    runs = spark.createDataFrame([(r, "t.yml") for r in ["r1", "r2", "r3", "r4"]],
                                 "run_accession string, template_file string")
    declared = {(r["run_accession"], r["field"], r["kind"]) for r in
                validate_declared_rules(values, runs, rules_df).collect()}
    assert {("r1", "sample_id", "not_unique"), ("r2", "sample_id", "not_unique")} <= declared
    assert ("r3", "sample_id", "not_unique") not in declared
    assert ("r4", "sample_id", "missing_required") in declared
    assert {("r1", "host_taxid", "regex"), ("r1", "host_taxid", "type"), ("r2", "host_taxid", "empty")} <= declared
