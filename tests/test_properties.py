"""Properties: planted signal, partition independence, plans without Python evaluation."""

from __future__ import annotations

import json
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from amplicore.operators import importer as imp
from amplicore.operators.features import stratified_folds
from amplicore.plans import biblio, features, importer, reads
from amplicore.sources.runs import read_run_reports
from amplicore.sources.tables import read_table


def _vectors(spark, labels, rng, signal):
    rows = []
    for i, label in enumerate(labels):
        x = rng.poisson(3, size=6).astype(float)
        if signal:
            x[0] += 20.0 if label == "a" else 0.0
        idx = [j for j in range(6) if x[j] > 0]
        rows.append(("T", f"s{i:03d}", label, 6, idx, [float(x[j]) for j in idx]))
    return spark.createDataFrame(rows, "table_id string, sample_id string, label string, size int, "
                                       "indices array<int>, values array<double>")


def test_prep_files_do_not_depend_on_partitioning(spark, sf_small):
    runs = read_run_reports(read_table(spark, sf_small, "run_reports"))
    def assign(df):
        typed = df.withColumn("prep_type", imp.prep_type_expr(F.col("library_strategy"), F.lit(None)))
        named = typed.withColumn("sample_name", F.col("sample_accession"))
        return sorted(map(tuple, imp.assign_prep_files(named, 3).select(
            "run_accession", "prep_file", "part").collect()))
    assert assign(runs) == assign(runs.repartition(7)) == assign(runs.coalesce(1))
    rows = imp.assign_prep_files(runs.withColumn("prep_type", F.lit("X")).withColumn(
        "sample_name", F.col("sample_accession")), 3).collect()
    per_file = {}
    for r in rows:
        per_file.setdefault((r["study_accession"], r["prep_file"], r["part"]), []).append(r["sample_name"])
    assert all(len(v) == len(set(v)) and len(v) <= 3 for v in per_file.values())


def _python_nodes(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"(BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas)", plan)


def test_column_jobs_have_no_python_in_their_plans(spark, sf_tiny):
    for job in [importer.filter_runs, importer.derive_sample_names, importer.scrub_names, importer.runinfo_headers,
                importer.assign_prep_types, features.read_sample_metadata_job, features.trace_diet_features,
                reads.trim_poly_g, reads.filter_reads, reads.file_stages, reads.keep_unmapped,
                biblio.extract_author_cards, biblio.publication_details, biblio.patent_counts]:
        assert _python_nodes(job(spark, sf_tiny)) == [], job.__name__


def test_sample_runs_exact_and_seeded(spark, sf_small):
    runs = read_run_reports(read_table(spark, sf_small, "run_reports"))
    sizes = {r["study_accession"]: r["n"] for r in runs.groupBy("study_accession").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    drawn = imp.sample_runs(runs, 5, seed=7).collect()
    per_study = {}
    for r in drawn:
        per_study.setdefault(r["study_accession"], set()).add(r["run_accession"])
    assert {s: len(v) for s, v in per_study.items()} == {s: min(5, n) for s, n in sizes.items()}
    again = imp.sample_runs(runs.repartition(5), 5, seed=7).collect()
    assert sorted(r["run_accession"] for r in again) == sorted(r["run_accession"] for r in drawn)
    other = imp.sample_runs(runs, 5, seed=8).collect()
    assert sorted(r["run_accession"] for r in other) != sorted(r["run_accession"] for r in drawn)
