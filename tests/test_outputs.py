"""Written outputs read back: feature TSVs, FASTA, sheets, FASTQ, staged and streamed results."""

from __future__ import annotations

import csv
import glob
import gzip
import os
import shutil

import pytest
from pyspark.sql import functions as F

from amplicore.plans import features, importer, reads
from amplicore.session import OUTPUT_DIR_CONF, checkpoint_dir


@pytest.fixture
def output(spark, scratch):
    spark.conf.set(OUTPUT_DIR_CONF, scratch)
    yield scratch
    spark.conf.unset(OUTPUT_DIR_CONF)


def only(pattern: str) -> str:
    """The single path matching ``pattern``: each job call writes into a folder of its own."""
    found = glob.glob(pattern)
    assert len(found) == 1, found
    return found[0]


def test_feature_tsv_round_trip(spark, sf_small, output):
    sizes = features.write_feature_tables(spark, sf_small).collect()
    cells = {(r["table_id"], r["feature_id"], r["sample_id"]): r["value"]
             for r in features.cells(spark, sf_small).collect()}
    back = {}
    for row in sizes:
        path = only(os.path.join(output, "write_feature_tables-*", "feature_tsv", f"{row['table_id']}.tsv"))
        with open(path) as fh:
            header = fh.readline().rstrip("\n").split("\t")
            assert header[0] == "#OTU ID"
            assert len(header) - 1 == row["n_samples"]
            lines = fh.read().splitlines()
        assert len(lines) == row["n_features"]
        for line in lines:
            parts = line.split("\t")
            for sample, value in zip(header[1:], parts[1:]):
                if float(value) != 0:
                    back[(row["table_id"], parts[0], sample)] = float(value)
    assert back == cells


def test_fasta_in_ordinal_order(spark, sf_small, output):
    rows = features.sequence_catalogue(spark, sf_small).orderBy("ordinal").collect()
    folder = only(os.path.join(output, "sequence_catalogue-*", "catalogue.fasta"))
    text = "".join(open(p).read() for p in sorted(glob.glob(os.path.join(folder, "part-*"))))
    lines = text.splitlines()
    assert lines[0::2] == [">" + r["seq_id"] for r in rows]
    assert lines[1::2] == [r["seq"] for r in rows]


def test_import_writes_sheets(spark, sf_small, scratch):
    out = os.path.join(scratch, "import")
    accepted = importer.run_import(spark, sf_small, out).collect()
    out = only(os.path.join(out, "import-*"))
    sheets = os.path.join(out, "files")
    studies = {r["study_accession"] for r in accepted}
    for study in studies:
        with open(os.path.join(sheets, f"{study}_sample_info.tsv")) as fh:
            assert fh.readline().split("\t")[0] == "sample_name"
    prep_files = glob.glob(os.path.join(sheets, "*_prep_info_*_part*.tsv"))
    assert prep_files
    n_lines = 0
    for path in prep_files:
        with open(path) as fh:
            header = fh.readline().rstrip("\n").split("\t")
            names = [line.split("\t")[0] for line in fh.read().splitlines()]
        assert header[0] == "sample_name"
        assert len(names) == len(set(names))
        n_lines += len(names)
    assert n_lines == len(accepted)
    assert os.path.isdir(os.path.join(out, "findings")) and glob.glob(os.path.join(sheets, "*_rejected_runs.tsv"))
    assert len(glob.glob(os.path.join(sheets, "*_study_config.txt"))) == len(
        importer.study_configs(spark, sf_small).collect())


def test_import_files_are_listed_with_their_lines(spark, sf_small, output):
    rows = importer.write_import_files(spark, sf_small).collect()
    folder = only(os.path.join(output, "import-files-*", "files"))
    assert {r.file_name for r in rows} == set(os.listdir(folder)) - {n for n in os.listdir(folder) if n.startswith((".", "_"))}
    assert {r.kind for r in rows} == {"runs", "sample", "prep", "findings", "rejected", "config", "title"}
    for r in rows:
        assert r.file_name.startswith(r.study_accession + "_")
        if r.n_lines is None:
            assert r.kind in ("config", "title")
            continue
        with open(os.path.join(folder, r.file_name), newline="") as fh:
            read = list(csv.reader(fh, delimiter="\t"))
        assert len(read) == r.n_lines > 1 and len({len(line) for line in read}) == 1
        assert r.n_columns == (len(read[0]) if r.kind in ("sample", "prep") else None)
    accepted = importer.import_studies(spark, sf_small).count()
    assert sum(r.n_lines - 1 for r in rows if r.kind == "prep") == accepted
    runs = importer.read_run_reports_job(spark, sf_small)
    assert sum(r.n_lines - 1 for r in rows if r.kind == "runs") == runs.count()


def test_read_counts_are_in_the_prep_sheets(spark, sf_small, output):
    rows = {r.run_prefix: r for r in importer.add_read_counts(spark, sf_small).collect()}
    want = {r.run_accession: r for r in reads.process_reads(spark, sf_small).collect()}
    assert rows.keys() == {r.run_prefix for r in importer.import_studies(spark, sf_small).collect()}
    assert all(r.raw_reads == (want[run].raw_reads if run in want else None) for run, r in rows.items()) and any(r.raw_reads for r in rows.values())
    seen = 0
    for path in glob.glob(os.path.join(output, "prep-sheets-*", "*.tsv")):
        with open(path, newline="") as fh:
            for line in csv.DictReader(fh, delimiter="\t"):
                counted = rows[line["run_prefix"]].raw_reads
                assert line.get("raw_reads", "") == ("" if counted is None else str(counted))
                seen += counted is not None
    assert seen == sum(r.raw_reads is not None for r in rows.values())


def test_pilot_import(spark, sf_small, output):
    rows = importer.import_subset(spark, sf_small).collect()
    first = {r.run_accession for r in importer.head_runs(spark, sf_small).collect()}
    assert rows and {r.run_prefix for r in rows} <= first
    assert len({r.scientific_name for r in rows}) == 1 and any(r.n_findings for r in rows)
    folder = only(os.path.join(output, "import-subset-*", "files"))
    for r in rows:
        with open(os.path.join(folder, r.prep_sheet), newline="") as fh:
            assert r.run_prefix in {line["run_prefix"] for line in csv.DictReader(fh, delimiter="\t")}
        with open(os.path.join(folder, r.sample_sheet), newline="") as fh:
            assert r.sample_name in {line["sample_name"] for line in csv.DictReader(fh, delimiter="\t")}


def test_fastq_files(spark, sf_tiny, output):
    counts = {r["file_name"]: r["n_records"] for r in reads.write_fastq_files(spark, sf_tiny).collect()}
    assert counts
    for name, n in counts.items():
        with gzip.open(only(os.path.join(output, "write_fastq_files-*", "fastq", name)), "rt") as fh:
            lines = fh.read().splitlines()
        assert len(lines) == 4 * n
        assert all(line.startswith("@") for line in lines[0::4]) and set(lines[2::4]) == {"+"}


def test_import_restart_reuses_stage(spark, sf_small):
    root = checkpoint_dir(spark).replace("file:", "")
    pattern = os.path.join(root, "import-stages", "enriched-*", "_SUCCESS")
    first = sorted(map(tuple, importer.import_restart(spark, sf_small).collect()))
    n_stages = len(glob.glob(pattern))
    second = sorted(map(tuple, importer.import_restart(spark, sf_small).collect()))
    assert len(glob.glob(pattern)) == n_stages >= 1
    assert first == second == sorted(map(tuple, importer.import_studies(spark, sf_small).collect()))


def test_import_sets_its_own_columns(spark, sf_small):
    accepted = {r.run_accession: r for r in importer.StudyImport(spark, sf_small).accepted.collect()}
    filled = importer.apply_template_defaults(spark, sf_small).where(F.col("field").isin("sample_name", "prep_file")).collect()
    assert filled and all(r.value == accepted[r.run_accession][r.field] for r in filled)


def test_import_steps_leave_their_reports(spark, sf_small, output):
    importer.read_run_reports_job(spark, sf_small)
    importer.load_templates_job(spark, sf_small)
    importer.enrich_runs(spark, sf_small)
    selected = importer.select_templates(spark, sf_small)
    summary = importer.violation_summary(spark, sf_small)
    configs = importer.study_configs(spark, sf_small)
    read = lambda pattern: spark.read.parquet(only(os.path.join(output, pattern)))
    assert read("runs-*/runs").count() == read("runs-*/runs").select("run_accession").distinct().count() > 0
    assert {r.template_file for r in read("templates-*/template_files").collect()} == {"broken_template.yml", "empty_template.yml"}
    assert all(len(r.files) > 1 and r.winner == max(r.files) for r in read("templates-*/shared_keys").collect())
    assert {r.reason for r in read("enriched-*/rejected").collect()} <= {"no sample document", "no experiment document"}
    assert read("selected-templates-*/findings").count() == selected.where("template_file IS NULL").count()
    reports = glob.glob(os.path.join(output, "findings-*", "*_validation_errors.tsv"))
    assert len(reports) == summary.select("study_accession").distinct().count()
    assert len(glob.glob(os.path.join(output, "study-configs-*", "*_study_title.txt"))) == configs.count()


def test_changed_inputs_are_not_taken_from_the_stage(spark, sf_small, sf_tiny):
    one = {r.run_prefix for r in importer.import_restart(spark, sf_tiny).collect()}
    assert {r.run_accession for r in importer.StudyImport(spark, sf_tiny, stage_dir=importer._stage_root(spark)).enriched.select("run_accession").distinct().collect()} == one
    other = importer.StudyImport(spark, sf_small, stage_dir=importer._stage_root(spark))
    assert {r.run_accession for r in other.enriched.select("run_accession").distinct().collect()} == {r.run_accession for r in other.accepted.collect()}
