"""Study import jobs: archive run reports and documents -> sheets.

:class:`StudyImport` builds the whole import as one lazy plan over all
studies: canonical runs, filters, sample names, usable documents, enriched
fields, prep types and files, templates, defaults and findings. The
functions below it are the individual jobs, each taking ``(spark,
data_dir)``; :func:`run_import` writes every output of an import.
"""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import asdict, dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amplicore.operators import importer as imp
from amplicore.operators import validation as val
from amplicore.operators.reads import attach_read_counts
from amplicore.operators.sheets import write_named_files
from amplicore.plans import import_files as files
from amplicore.plans.reads import ReadProcessing
from amplicore.plans.sql_fragments import RUNS_CTE, scrub_sql
from amplicore.session import (
    checkpoint_dir, complete_attempts, file_states, materialize, output_dir, unique_subdir, work_folder, write_attempt)
from amplicore.sources import documents as docs_src
from amplicore.sources.lookup import load_type_lookup, read_type_lookup
from amplicore.sources.runs import fastq_manifest, read_report_files, read_run_reports, write_runs
from amplicore.sources.tables import read_table
from amplicore.sources.templates import load_templates, shared_template_keys

#: Sample fields shown as a wide sheet by :func:`pivot_attributes`.
PIVOT_FIELDS = ["collection_date", "sample_type", "latitude", "longitude", "host_subject_id",
                "sex", "age", "geo_loc_name"]

RESULT_COLUMNS = ["study_accession", "sample_name", "run_prefix", "prep_type", "prep_file", "part"]


@dataclass(frozen=True)
class ImportOptions:
    """Options of one import; filters compare case-insensitively.

    ``first_runs`` takes only so many runs of each study, before any filter:
    the first of its report, or with a ``seed`` random ones. ``template`` names
    the one template that all runs are checked against. ``prefix`` starts the
    names of the sheets.
    """

    platforms: tuple[str, ...] = ("ILLUMINA",)
    strategies: tuple[str, ...] = ()
    scientific_names: tuple[str, ...] = ()
    sources: tuple[str, ...] = ()
    max_prep: int = 10000
    config_keys: dict = field(default_factory=dict)
    first_runs: int = 0
    seed: int | None = None
    template: str | None = None
    prefix: str = ""

    def stage_key(self, inputs: list[tuple]) -> str:
        """A short key naming rows staged with these options from ``inputs``, the states of the input files."""
        text = json.dumps([asdict(self), inputs], sort_keys=True, default=list)
        return hashlib.sha1(text.encode()).hexdigest()[:16]


class StudyImport:
    """The lazy plan of one import over a data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, options: ImportOptions | None = None,
                 stage_dir: str | None = None, tables: dict[str, DataFrame] | None = None):
        self.tables = tables or {}  # used in place of those of the data folder
        self.spark = spark
        self.data_dir = data_dir
        self.options = options or ImportOptions()
        self.stage_dir = stage_dir
        # results reused by many branches of the plan are written here once
        self.work_dir = work_folder(spark, "import")

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(df, self.work_dir, name)

    def table(self, name: str) -> DataFrame:
        return self.tables[name] if name in self.tables else read_table(self.spark, self.data_dir, name)

    # -- inputs -----------------------------------------------------------
    @cached_property
    def runs(self) -> DataFrame:
        runs, n = read_run_reports(self.table("run_reports")), self.options.first_runs
        if n:
            runs = imp.head_runs(runs, n).drop("rank") if self.options.seed is None else imp.sample_runs(runs, n, self.options.seed)
            runs = self.keep(runs, "runs")
        return runs

    @cached_property
    def documents(self) -> DataFrame:
        return self.table("xml_documents")

    @cached_property
    def sample_docs(self) -> DataFrame:
        return docs_src.latest_usable(self.documents, "sample").select("accession")

    @cached_property
    def experiment_docs(self) -> DataFrame:
        return docs_src.latest_usable(self.documents, "experiment").select("accession")

    @cached_property
    def sample_attrs(self) -> DataFrame:
        return self.keep(docs_src.parse_sample_documents(self.documents), "sample_attrs")

    @cached_property
    def experiment_attrs(self) -> DataFrame:
        return self.keep(docs_src.parse_experiment_documents(self.documents), "experiment_attrs")

    @cached_property
    def study_docs(self) -> DataFrame:
        return docs_src.parse_study_documents(self.documents)

    @cached_property
    def rules(self) -> DataFrame:
        # templates are a fixed, small table: parse the YAML once per import
        return load_templates(self.table("templates")).cache()

    @cached_property
    def lookup(self) -> DataFrame:
        return load_type_lookup(self.table("type_lookup"))

    # -- runs -------------------------------------------------------------
    @cached_property
    def filtered(self) -> DataFrame:
        o = self.options
        return imp.filter_runs(self.runs, o.platforms, o.strategies, o.scientific_names, o.sources)

    @cached_property
    def rejected(self) -> DataFrame:
        return imp.rejected_runs(self.filtered, self.sample_docs, self.experiment_docs)

    @cached_property
    def named(self) -> DataFrame:
        names = imp.derive_sample_names(self.runs).select("run_accession", "sample_name")
        usable = imp.usable_runs(self.filtered, self.sample_docs, self.experiment_docs)
        return usable.join(names, "run_accession")

    @cached_property
    def enriched(self) -> DataFrame:
        fresh = imp.enrich_runs(self.named, self.experiment_attrs, self.sample_attrs)
        if self.options.template:
            fresh = val.renamed_organism(fresh, self.named, self.rules, self.options.template)
        if not self.stage_dir:
            return self.keep(fresh, "enriched")
        inputs = file_states([self.table(name) for name in ("run_reports", "xml_documents", "templates")])
        return stage(fresh, self.stage_dir, f"enriched-{self.options.stage_key(inputs)}")

    @cached_property
    def accepted(self) -> DataFrame:
        typed = imp.assign_prep_types(self.named, self.experiment_attrs)
        return self.keep(imp.assign_prep_files(typed, self.options.max_prep), "accepted")

    def result(self) -> DataFrame:
        return self.accepted.select(*RESULT_COLUMNS)

    # -- templates --------------------------------------------------------
    @cached_property
    def selected(self) -> DataFrame:
        return self.keep(val.select_templates(self.accepted, self.enriched, self.rules, self.options.template), "selected")

    @cached_property
    def defaults(self) -> DataFrame:
        filled = val.apply_template_defaults(self.selected, self.enriched, self.rules)
        # columns that the import itself sets never take a default
        own = F.explode(F.create_map(F.lit("sample_name"), "sample_name", F.lit("prep_file"), "prep_file")).alias("field", "own")
        return self.keep(filled.join(self.accepted.select("run_accession", own), ["run_accession", "field"], "left").select(
            "run_accession", "field", F.coalesce("own", "value").alias("value")), "defaults")

    @cached_property
    def values(self) -> DataFrame:
        return val.template_values(self.selected, self.enriched, self.defaults)

    @cached_property
    def value_findings(self) -> DataFrame:
        return self.keep(val.validate_sample_values(self.values, self.rules), "value_findings")

    @cached_property
    def declared_findings(self) -> DataFrame:
        with_template = self.selected.where(F.col("template_file").isNotNull())
        return self.keep(val.validate_declared_rules(self.values, with_template, self.rules), "declared_findings")

    @cached_property
    def summary(self) -> DataFrame:
        findings = self.value_findings.unionByName(self.declared_findings)
        return val.violation_summary(findings, self.accepted)

    # -- sheets -----------------------------------------------------------
    @cached_property
    def routing(self) -> DataFrame:
        return imp.split_sample_prep(self.enriched, self.accepted)

    @cached_property
    def kept_fields(self) -> DataFrame:
        return imp.drop_empty_columns(self.enriched, self.accepted)

    @cached_property
    def placeholders(self) -> DataFrame:
        return imp.amplicon_placeholders(self.accepted, self.enriched)

    @cached_property
    def sample_types(self) -> DataFrame:
        return imp.normalize_sample_types(self.sample_attrs, self.lookup)

    def sample_sheet_cells(self) -> DataFrame:
        """Cells of the sample sheets: one line per sample, its first run."""
        first = (self.accepted.groupBy("study_accession", "sample_name")
                 .agg(F.min_by("run_accession", F.struct("row_ord", "run_accession")).alias("run_accession"),
                      F.min("row_ord").alias("row_ord")))
        runs = self.accepted.select("run_accession", "sample_accession", "prep_file")
        sample_fields = (self.routing.where(F.col("sheet") == "sample")
                         .join(self.kept_fields, ["study_accession", "field"], "left_semi")
                         .select("study_accession", "field"))
        enriched = (self.enriched.join(first.select("run_accession", "study_accession"), "run_accession")
                    .join(sample_fields, ["study_accession", "field"], "left_semi")
                    .select("run_accession", "field", "value"))
        # the import sets the reserved columns itself; a template default never replaces them
        defaults = self.defaults.where(~F.col("field").isin(imp.PREP_FIELDS + imp.RESERVED_FIELDS))
        types = (runs.join(self.sample_types, runs.sample_accession == self.sample_types.accession)
                 .select("run_accession", F.explode(F.array(*[
                     F.struct(F.lit(c).alias("field"), F.col(c).alias("value"))
                     for c in ["simple_sample_type", "qiita_empo_1", "qiita_empo_2", "qiita_empo_3"]]))
                     .alias("c"))
                 .select("run_accession", "c.field", "c.value"))
        own = runs.select("run_accession", F.explode(F.array(
            F.struct(F.lit("prep_file").alias("field"), F.col("prep_file").alias("value")))).alias("c")
        ).select("run_accession", "c.field", "c.value")
        cells = enriched.unionByName(defaults).unionByName(types).unionByName(own)
        cells = (first.join(cells, "run_accession")
                 .groupBy("study_accession", "sample_name", "row_ord", "field")
                 .agg(F.max("value").alias("value")))
        name_cells = first.select("study_accession", "sample_name", "row_ord",
                                  F.lit("sample_name").alias("field"), F.col("sample_name").alias("value"))
        return cells.unionByName(name_cells).where(F.col("value").isNotNull())

    def prep_sheet_cells(self) -> DataFrame:
        """Non-null cells of the prep sheets, one line per run."""
        prep_fields = self.routing.where(F.col("sheet") == "prep").select("study_accession", "field")
        runs = self.accepted.select("run_accession", "study_accession", "prep_file", "part",
                                    "run_prefix", "sample_name", "row_ord")
        values = self.enriched.select("run_accession", "field", "value")
        cells = (runs.join(values, "run_accession")
                 .join(prep_fields, ["study_accession", "field"], "left_semi"))
        # placeholders stand for prep fields the whole study lacks, so they are not routed
        placeholders = runs.join(self.placeholders, "run_accession")
        name_cells = runs.withColumn("field", F.lit("sample_name")).withColumn("value", F.col("sample_name"))
        return (cells.unionByName(placeholders).unionByName(name_cells)
                .where(F.col("value").isNotNull()))


# ------------------------------------------------------------------ staging

def stage(df: DataFrame, folder: str, key: str) -> DataFrame:
    """Reuse rows staged under ``folder`` for ``key`` when a complete copy exists.

    Each attempt writes a new folder ``<key>-<id>``; the ``_SUCCESS`` marker
    Spark writes last tells complete attempts from ones a stopped job left
    behind, which are skipped, never removed.
    """
    spark = df.sparkSession
    done = complete_attempts(spark, folder, f"{key}-")
    path = done[0] if done else write_attempt(df, folder, f"{key}-")
    return spark.read.parquet(path)


def _stage_root(spark: SparkSession) -> str | None:
    root = checkpoint_dir(spark)
    return os.path.join(root, "import-stages") if root else None


# ------------------------------------------------------------------- jobs

def run_import(spark: SparkSession, data_dir: str, out_dir: str,
               options: ImportOptions | None = None) -> DataFrame:
    """Run an import, write everything it gives and return the accepted runs.

    Enriched runs are staged under ``out_dir/stages`` keyed by the options and
    input files, so a restart with the same ones reuses them. Outputs go to a
    new folder ``out_dir/import-<id>`` of each call, see
    :func:`amplicore.plans.import_files.write_import`.
    """
    job = StudyImport(spark, data_dir, options, stage_dir=os.path.join(out_dir, "stages"))
    files.write_import(job, unique_subdir(out_dir, "import"))
    return job.result()


def new_folder(spark: SparkSession, job: str) -> str | None:
    """A new folder for what a job writes: under the output folder if one is set, else the checkpoint folder."""
    return output_dir(spark, job) or work_folder(spark, job)


# ---------------------------------------------------- individual queries

def _runs(spark, data_dir) -> DataFrame:
    return read_run_reports(read_table(spark, data_dir, "run_reports"))


def _docs(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "xml_documents")


def import_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all studies: write every file and return the accepted runs with sample names, prep types, prep files and parts."""
    job = StudyImport(spark, data_dir, stage_dir=_stage_root(spark))
    if folder := new_folder(spark, "import"):
        files.write_import(job, folder)
    return job.result()


def write_import_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the files of an import of all studies into a new folder and list them with their line counts."""
    folder = new_folder(spark, "import-files")
    if not folder:
        raise ValueError("writing files needs an output folder or spark.checkpoint.dir")
    return files.written_files(spark, files.write_import(StudyImport(spark, data_dir), folder))


def import_subset(spark: SparkSession, data_dir: str, n: int = 5, template: str = "generic_template.yml", prefix: str = "pilot", seed: int | None = None) -> DataFrame:
    """Import a pilot of every study: its first runs, or random ones by ``seed``, checked against one template.

    Writes the import's files; the returned runs name the sheets that hold them
    and count their findings.
    """
    job = StudyImport(spark, data_dir, ImportOptions(first_runs=n, template=template, prefix=prefix, seed=seed))
    if folder := new_folder(spark, "import-subset"):
        files.write_import(job, folder)
    names = job.enriched.where(F.col("field").isin("scientific_name", "orig_scientific_name")).groupBy("run_accession").pivot(
        "field", ["orig_scientific_name", "scientific_name"]).agg(F.first("value"))
    findings = job.value_findings.groupBy("run_accession").agg(F.count(F.lit(1)).alias("n_findings"))
    return job.accepted.drop("scientific_name").join(names, "run_accession", "left").join(findings, "run_accession", "left").select(
        "run_prefix", "study_accession", "sample_name", "prep_type", "orig_scientific_name", "scientific_name", F.coalesce("n_findings", F.lit(0)).alias("n_findings"),
        files.sample_sheet_name(prefix).alias("sample_sheet"), files.prep_sheet_name(prefix).alias("prep_sheet"))


def import_from_files(spark: SparkSession, data_dir: str, report_files: list[str] | str, lookup_file: str) -> DataFrame:
    """Accepted runs of an import that reads its runs and its sample-type lookup from text files.

    Documents and templates are tables of ``data_dir``. Each run has the simple
    type of its sample, null if the lookup has none.
    """
    tables = {"run_reports": read_report_files(spark, report_files), "type_lookup": read_type_lookup(spark, lookup_file)}
    folder = work_folder(spark, "report-files")
    job = StudyImport(spark, data_dir, tables={name: materialize(table, folder, name) for name, table in tables.items()})
    types = job.sample_types.select(F.col("accession").alias("sample_accession"), "simple_sample_type")
    return job.accepted.join(types, "sample_accession", "left").select(
        "run_prefix", "study_accession", "sample_name", "prep_type", "prep_file", "part", "simple_sample_type")


READ_COUNTS = ["raw_reads", "post_qc_reads", "non_human_reads", "frac_non_human_from_raw", "frac_non_human_from_qc"]


def add_read_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prep sheets with the read counts of every run as further columns, and return the runs with their counts."""
    job = StudyImport(spark, data_dir)
    counts = attach_read_counts(job.accepted, ReadProcessing(spark, data_dir).processed().drop("route"))
    counts = job.keep(counts.select("run_prefix", "run_accession", "study_accession", "sample_name", "prep_file", "part", "row_ord", *READ_COUNTS), "counts")
    entries = F.explode(F.create_map(*[x for c in READ_COUNTS for x in (F.lit(c), F.col(c).cast("string"))])).alias("field", "value")
    if folder := new_folder(spark, "prep-sheets"):
        cells = job.prep_sheet_cells()
        cells = cells.unionByName(counts.select("*", entries).where("value IS NOT NULL").select(cells.columns))
        write_named_files(files.prep_sheet_lines(cells), folder)
    return counts.drop("run_accession", "row_ord")


def import_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`import_studies` with enriched runs staged in the checkpoint folder.

    A second call with the same options reuses the staged rows instead of
    recomputing them; changed filters give a different stage key.
    """
    job = StudyImport(spark, data_dir, stage_dir=_stage_root(spark))
    job.enriched  # writes the stage, or reuses a complete one written with the same options from the same files
    return job.result()


def read_run_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical runs, one per distinct report row; stored as a table partitioned by study."""
    runs = _runs(spark, data_dir)
    if folder := new_folder(spark, "runs"):
        write_runs(runs, os.path.join(folder, "runs"))
    return runs


def parse_sample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs_src.parse_sample_documents(_docs(spark, data_dir))


def parse_experiment_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs_src.parse_experiment_documents(_docs(spark, data_dir))


def parse_study_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs_src.parse_study_documents(_docs(spark, data_dir))


def resolve_study_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    accessions = _runs(spark, data_dir).select("study_accession").distinct()
    return imp.resolve_study_ids(accessions, docs_src.parse_study_documents(_docs(spark, data_dir)))


def study_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title, alias, abstract and description of every study, written as a config and a title file each."""
    accessions = _runs(spark, data_dir).select("study_accession").distinct()
    documents = materialize(docs_src.parse_study_documents(_docs(spark, data_dir)), work_folder(spark, "study-documents"), "documents")
    if folder := new_folder(spark, "study-configs"):
        write_named_files(files.config_lines(accessions, documents, {}), folder)
    return imp.study_configs(accessions, documents)


def load_templates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules of all templates; files that give none and keys that several share are reported in tables."""
    templates = read_table(spark, data_dir, "templates")
    rules = load_templates(templates)
    if folder := new_folder(spark, "templates"):
        files.write_template_reports(templates, rules, folder)
    return rules


def load_type_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_type_lookup(read_table(spark, data_dir, "type_lookup"))


def scrub_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return imp.scrub_names(docs_src.raw_tags(_docs(spark, data_dir)))


def runinfo_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return imp.runinfo_headers(docs_src.raw_tags(_docs(spark, data_dir), kinds=("sample",)))


def filter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs on ILLUMINA with strategy WGS or AMPLICON."""
    return (imp.filter_runs(_runs(spark, data_dir), platforms=["ILLUMINA"], strategies=["WGS", "AMPLICON"])
            .select("run_accession", "study_accession", "row_ord"))


def selection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return imp.selection_report(_runs(spark, data_dir), platforms=["ILLUMINA"], strategies=["WGS", "AMPLICON"])


def derive_sample_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return imp.derive_sample_names(_runs(spark, data_dir)).select("run_accession", "study_accession", "sample_name")


def enrich_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final fields of every run with usable documents; the others are written with the reason."""
    job = StudyImport(spark, data_dir, ImportOptions(platforms=()))
    if folder := new_folder(spark, "enriched"):
        job.rejected.write.parquet(os.path.join(folder, "rejected"))
    runs = imp.usable_runs(job.runs, job.sample_docs, job.experiment_docs)
    return imp.enrich_runs(runs, job.experiment_attrs, job.sample_attrs)


def assign_prep_types(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = _runs(spark, data_dir)
    return (imp.assign_prep_types(runs, docs_src.parse_experiment_documents(_docs(spark, data_dir)))
            .select("run_accession", "library_strategy", "target_gene", "prep_type"))


def assign_prep_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Illumina runs with prep file and part, 250 runs per part."""
    runs = _runs(spark, data_dir).where(F.lower("platform") == "illumina")
    typed = imp.assign_prep_types(runs, docs_src.parse_experiment_documents(_docs(spark, data_dir)))
    named = typed.withColumn("sample_name", F.col("sample_accession"))
    return (imp.assign_prep_files(named, 250)
            .select("study_accession", "sample_name", "run_prefix", "prep_file", "part"))


def head_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return imp.head_runs(_runs(spark, data_dir), 5).select("study_accession", "run_accession", "rank")


def sample_runs(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return imp.sample_runs(_runs(spark, data_dir), 5, seed).select("study_accession", "run_accession")


def dedupe_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    first = imp.dedupe_samples(_runs(spark, data_dir))
    return first.select("study_accession", "sample_accession", "run_accession", "library_name",
                        F.col("platform").alias("instrument_platform"), "library_strategy")


def pivot_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = _docs(spark, data_dir)
    return imp.pivot_attributes(docs_src.parse_sample_documents(docs), PIVOT_FIELDS,
                                accessions=docs_src.latest_usable(docs, "sample"))


def normalize_sample_types(spark: SparkSession, data_dir: str) -> DataFrame:
    lookup = load_type_lookup(read_table(spark, data_dir, "type_lookup"))
    return imp.normalize_sample_types(docs_src.parse_sample_documents(_docs(spark, data_dir)), lookup)


def select_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The template of every accepted run; runs without one and keys that several files share are reported in tables."""
    job = StudyImport(spark, data_dir)
    if folder := new_folder(spark, "selected-templates"):
        val.no_template_findings(job.selected).write.parquet(os.path.join(folder, "findings"))
        shared_template_keys(job.rules).write.parquet(os.path.join(folder, "shared_keys"))
    return job.selected.select("run_accession", "scientific_name", "template_file")


def apply_template_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return StudyImport(spark, data_dir).defaults


def validate_sample_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return StudyImport(spark, data_dir).value_findings


def validate_declared_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return StudyImport(spark, data_dir).declared_findings


def violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings counted per study, template, field, value and kind; written as one report per study."""
    job = StudyImport(spark, data_dir)
    summary = job.keep(job.summary, "summary")
    if folder := new_folder(spark, "findings"):
        write_named_files(files.findings_lines(summary), folder)
    return summary


def split_sample_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    return StudyImport(spark, data_dir).routing


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return StudyImport(spark, data_dir).kept_fields


def amplicon_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    return StudyImport(spark, data_dir).placeholders


def write_sample_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sample sheets of all studies into a new folder and return their cells."""
    job = StudyImport(spark, data_dir)
    cells = job.keep(job.sample_sheet_cells(), "sample_cells")
    if folder := new_folder(spark, "sample-sheets"):
        write_named_files(files.sample_sheet_lines(cells), folder)
    return cells.select(
        "study_accession", "sample_name", "field", "value")


def write_prep_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prep sheets of all studies into a new folder and return their cells."""
    job = StudyImport(spark, data_dir)
    cells = job.keep(job.prep_sheet_cells(), "prep_cells")
    if folder := new_folder(spark, "prep-sheets"):
        write_named_files(files.prep_sheet_lines(cells), folder)
    return cells.select(
        "study_accession", "prep_file", "part", "run_prefix", "sample_name", "field", "value")


def fastq_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fastq_manifest(_runs(spark, data_dir))


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over the input tables stating what the jobs above return; the
# tests compare each job with its statement.

CANONICAL_RUNS_SQL = f"""WITH {RUNS_CTE}
SELECT run_accession, study_accession, report_line AS row_ord, secondary_sample_accession AS sample_accession,
  experiment_accession, instrument_platform AS platform, instrument_model, library_strategy, library_source,
  library_layout, library_name, scientific_name, fastq_ftp, run_accession AS run_prefix, 'TRUE' AS ebi_import
FROM runs"""

ILLUMINA_WGS_AMPLICON_RUNS_SQL = f"""WITH {RUNS_CTE}
SELECT run_accession, study_accession, report_line AS row_ord FROM runs
WHERE lower(instrument_platform) IN ('illumina') AND lower(library_strategy) IN ('wgs', 'amplicon')"""

FIRST_FIVE_RUNS_SQL = f"""WITH {RUNS_CTE}
SELECT study_accession, run_accession, rank FROM (
  SELECT study_accession, run_accession,
         row_number() OVER (PARTITION BY study_accession ORDER BY report_line, run_accession)::INT AS rank
  FROM runs) WHERE rank <= 5"""

FIRST_RUN_PER_SAMPLE_SQL = f"""WITH {RUNS_CTE}
SELECT study_accession, secondary_sample_accession AS sample_accession, run_accession, library_name,
       instrument_platform, library_strategy
FROM (SELECT *, row_number() OVER (PARTITION BY study_accession, secondary_sample_accession
                                   ORDER BY report_line, run_accession) AS rn FROM runs)
WHERE rn = 1"""

NAMES_CTE = f"""per_study AS (
  SELECT study_accession, count(*) AS n_runs, count(DISTINCT secondary_sample_accession) AS n_samples,
         count(DISTINCT library_name) AS n_libraries FROM runs GROUP BY 1),
names AS (
  SELECT run_accession, study_accession,
    CASE WHEN n_runs > 1 AND n_samples = 1 AND n_libraries > 1 AND library_name IS NOT NULL
           THEN replace({scrub_sql('library_name')}, '_', '.')
         WHEN n_runs > 1 AND n_samples = 1 THEN secondary_sample_accession || '.' || run_accession
         ELSE secondary_sample_accession END AS sample_name
  FROM runs JOIN per_study USING (study_accession))"""

SAMPLE_NAMES_SQL = f"""WITH {RUNS_CTE}, {NAMES_CTE}
SELECT run_accession, study_accession, sample_name FROM names"""

DOWNLOAD_MANIFEST_SQL = f"""WITH {RUNS_CTE},
pieces AS (SELECT run_accession, list_filter(string_split(fastq_ftp, ';'), lambda p: p <> '') AS lst
           FROM runs WHERE fastq_ftp IS NOT NULL),
items AS (SELECT run_accession, unnest(lst) AS piece, unnest(range(len(lst)))::INT AS pos FROM pieces)
SELECT run_accession, pos, 'ftp://' || piece AS uri, regexp_extract(piece, '[^/]*$') AS base_name FROM items"""

TYPE_LOOKUP_SQL = """SELECT sample_type, simple_sample_type, empo_1, empo_2, empo_3 FROM (
  SELECT regexp_replace(sample_type, '\r$', '') AS sample_type,
         regexp_replace(simple_sample_type, '\r$', '') AS simple_sample_type,
         regexp_replace(empo_1, '\r$', '') AS empo_1, regexp_replace(empo_2, '\r$', '') AS empo_2,
         regexp_replace(empo_3, '\r$', '') AS empo_3,
         row_number() OVER (PARTITION BY regexp_replace(sample_type, '\r$', '') ORDER BY line_no DESC) AS rn
  FROM type_lookup) WHERE rn = 1"""

SELECTION_REPORT_SQL = f"""WITH {RUNS_CTE},
flags AS (SELECT study_accession, instrument_platform, library_strategy, scientific_name, library_source,
                 coalesce(lower(instrument_platform) IN ('illumina'), false) AS ok1,
                 coalesce(lower(library_strategy) IN ('wgs', 'amplicon'), false) AS ok2
          FROM runs),
items AS (
  SELECT study_accession, 1 AS step, 'instrument_platform' AS filter, instrument_platform AS value, ok1 AS kept
  FROM flags
  UNION ALL SELECT study_accession, 2, 'library_strategy', library_strategy, ok2 FROM flags WHERE ok1
  UNION ALL SELECT study_accession, 3, 'scientific_name', scientific_name, true FROM flags WHERE ok1 AND ok2
  UNION ALL SELECT study_accession, 4, 'library_source', library_source, true FROM flags WHERE ok1 AND ok2),
empty AS (SELECT study_accession, NOT bool_or(ok1 AND ok2) AS study_left_empty FROM flags GROUP BY 1)
SELECT study_accession, step::INT AS step, filter, value, count(*) AS n_runs, bool_or(kept) AS kept, study_left_empty
FROM items JOIN empty USING (study_accession)
GROUP BY study_accession, step, filter, value, study_left_empty"""


def _decode_sql(expr: str) -> str:
    """Nested ``replace`` calls decoding the five XML entities, ampersand last."""
    for old, new in [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "''"), ("&amp;", "&")]:
        expr = f"replace({expr}, '{old}', '{new}')"
    return expr


def _usable_cte(name: str, kind: str, root: str, entity: str) -> str:
    """Latest-fetched body per accession among bodies that hold a complete document."""
    return (f"""{name} AS (
  SELECT accession, arg_max(xml, fetched_at) AS xml FROM xml_documents
  WHERE doc_kind = '{kind}' AND regexp_matches(xml,
    '(?s)^\\s*(<\\?xml[^>]*\\?>\\s*)?<{root}[^>]*>.*<{entity}[ >].*</{entity}>\\s*</{root}>\\s*$')
  GROUP BY accession)""")


def _attribute_item(block: str) -> str:
    """SQL lambda body turning one TAG/VALUE block into a ``{field, value}`` struct."""
    tag = _decode_sql(f"regexp_extract({block}, '(?s)<TAG>([^<]*)</TAG>', 1)")
    value = _decode_sql(f"regexp_extract({block}, '(?s)<VALUE>([^<]*)</VALUE>', 1)")
    return (f"{{'field': {scrub_sql('lower(' + tag + ')')}, "
            f"'value': CASE WHEN contains({block}, '<VALUE>') THEN {value} ELSE 'not provided' END}}")


EXPERIMENTS_CTE = _usable_cte("experiments", "experiment", "EXPERIMENT_SET", "EXPERIMENT")
SAMPLES_CTE = _usable_cte("samples", "sample", "SAMPLE_SET", "SAMPLE")

#: Items of experiment documents: title, then attributes, numbered from 0.
EXPERIMENT_ATTRS_CTE = f"""exp_lists AS (
  SELECT accession, list_concat(
    list_transform(regexp_extract_all(xml, '(?s)<TITLE>([^<]*)</TITLE>', 1)[1:1],
                   lambda t: {{'field': 'experiment_title_specific', 'value': {_decode_sql('t')}}}),
    list_transform(regexp_extract_all(xml, '(?s)<EXPERIMENT_ATTRIBUTE>(.*?)</EXPERIMENT_ATTRIBUTE>', 1),
                   lambda b: {_attribute_item('b')})) AS items
  FROM experiments),
exp_attrs AS (SELECT accession, unnest(range(len(items)))::INT AS pos, unnest(items).field AS field,
                     unnest(items).value AS value FROM exp_lists)"""

_NAME_CHILD = "<([A-Za-z_][A-Za-z0-9_.-]*)>([^<]*)</[A-Za-z_][A-Za-z0-9_.-]*>"

#: Items of sample documents: title, SAMPLE_NAME children, attributes, numbered from 0.
SAMPLE_ATTRS_CTE = f"""sample_lists AS (
  SELECT accession, list_concat(
    list_transform(regexp_extract_all(xml, '(?s)<TITLE>([^<]*)</TITLE>', 1)[1:1],
                   lambda t: {{'field': 'sample_title_specific', 'value': {_decode_sql('t')}}}),
    list_transform(list_zip(
        regexp_extract_all(regexp_extract(xml, '(?s)<SAMPLE_NAME>(.*?)</SAMPLE_NAME>', 1), '{_NAME_CHILD}', 1),
        regexp_extract_all(regexp_extract(xml, '(?s)<SAMPLE_NAME>(.*?)</SAMPLE_NAME>', 1), '{_NAME_CHILD}', 2)),
                   lambda z: {{'field': {scrub_sql('lower(z[1])')}, 'value': {_decode_sql('z[2]')}}}),
    list_transform(regexp_extract_all(xml, '(?s)<SAMPLE_ATTRIBUTE>(.*?)</SAMPLE_ATTRIBUTE>', 1),
                   lambda b: {_attribute_item('b')})) AS items
  FROM samples),
sample_attrs AS (SELECT accession, unnest(range(len(items)))::INT AS pos, unnest(items).field AS field,
                        unnest(items).value AS value FROM sample_lists)"""

TARGET_GENES_CTE = """target_genes AS (
  SELECT accession AS experiment_accession, arg_max(value, pos) AS target_gene
  FROM exp_attrs WHERE field = 'target_gene' GROUP BY 1)"""

PREP_TYPE_EXPR = """CASE WHEN library_strategy IN ('AMPLICON', 'OTHER') THEN
    CASE WHEN target_gene IN ('16S', '16S rRNA', '16S rDNA', '16S RNA', '16S DNA', '16S ') THEN '16S'
         WHEN target_gene IN ('18S', '18S rRNA', '18S rDNA', '18S RNA', '18S DNA', '18S ') THEN '18S'
         WHEN target_gene IN ('ITS', 'ITS1', 'ITS2', 'ITS ') THEN 'ITS' ELSE 'AMBIGIOUS' END
  WHEN library_strategy IN ('POOLCLONE', 'CLONE', 'WGS', 'WGA', 'ChIP-Seq') THEN 'Metagenomic'
  WHEN library_strategy IN ('WXS', 'RNA-Seq', 'miRNA-Seq', 'ncRNA-Seq') THEN 'Metatranscriptomic'
  WHEN library_strategy = 'Bisulfite-Seq' THEN 'Metgenomic' ELSE 'AMBIGIOUS' END"""


def _prep_files(part_size: int) -> str:
    """Prep file and part over ``typed`` rows (study, sample_name, run, report_line, prep_type)."""
    return f"""filed AS (
  SELECT *, prep_type || '_' || (row_number() OVER (PARTITION BY study_accession, prep_type, sample_name
                                                   ORDER BY report_line, run_accession) - 1) AS prep_file
  FROM typed),
parted AS (
  SELECT *, ((row_number() OVER (PARTITION BY study_accession, prep_file
                                 ORDER BY report_line, run_accession) - 1) // {part_size})::INT AS part
  FROM filed)"""


#: Accepted runs of an import: Illumina, both documents usable, named, typed and filed.
ACCEPTED_CTE = f"""typed AS (
  SELECT r.study_accession, n.sample_name, r.run_accession, r.report_line, r.library_strategy, t.target_gene,
         {PREP_TYPE_EXPR.replace("library_strategy", "r.library_strategy").replace("target_gene", "t.target_gene")}
           AS prep_type
  FROM runs r JOIN names n USING (run_accession)
  LEFT JOIN target_genes t ON t.experiment_accession = r.experiment_accession
  WHERE lower(r.instrument_platform) IN ('illumina')
    AND r.secondary_sample_accession IN (SELECT accession FROM samples)
    AND r.experiment_accession IN (SELECT accession FROM experiments)),
{_prep_files(10000)},
accepted AS (SELECT study_accession, sample_name, run_accession AS run_prefix, prep_type, prep_file, part FROM parted)"""

_REPORT_FIELDS = [
    ("run_accession", "run_accession"), ("study_accession", "study_accession"),
    ("row_ord", "CAST(report_line AS VARCHAR)"), ("sample_accession", "secondary_sample_accession"),
    ("experiment_accession", "experiment_accession"), ("platform", "instrument_platform"),
    ("instrument_model", "instrument_model"), ("library_strategy", "library_strategy"),
    ("library_source", "library_source"), ("library_layout", "library_layout"), ("library_name", "library_name"),
    ("scientific_name", "scientific_name"), ("fastq_ftp", "fastq_ftp"), ("run_prefix", "run_accession"),
    ("ebi_import", "'TRUE'")]

_PROTECT = ("CASE WHEN field IN ('study_id', 'sample_name', 'run_prefix', 'prep_file') "
            "THEN 'orig_' || field ELSE field END")

#: Final field values of runs with both documents: report, then experiment, then sample items.
ENRICHED_CTE = f"""usable AS (
  SELECT * FROM runs WHERE secondary_sample_accession IN (SELECT accession FROM samples)
                       AND experiment_accession IN (SELECT accession FROM experiments)),
report_items AS (
  SELECT run_accession, unnest([{", ".join("'" + f + "'" for f, _ in _REPORT_FIELDS)}]) AS field,
         unnest([{", ".join(e for _, e in _REPORT_FIELDS)}]) AS value, 'report' AS source, 0 AS lvl,
         unnest(range({len(_REPORT_FIELDS)})) AS pos
  FROM usable),
items AS (
  SELECT * FROM report_items
  UNION ALL SELECT u.run_accession, {_PROTECT}, e.value, 'prep', 1, e.pos
            FROM usable u JOIN exp_attrs e ON e.accession = u.experiment_accession
  UNION ALL SELECT u.run_accession, {_PROTECT}, a.value, 'sample', 2, a.pos
            FROM usable u JOIN sample_attrs a ON a.accession = u.secondary_sample_accession),
enriched AS (
  SELECT run_accession, field, arg_max({{'value': value, 'source': source}}, lvl * 1000000 + pos) AS w
  FROM items GROUP BY ALL)"""

_IMPORT_CTES = (f"{RUNS_CTE}, {EXPERIMENTS_CTE}, {EXPERIMENT_ATTRS_CTE}, {TARGET_GENES_CTE}, "
                f"{SAMPLES_CTE}, {SAMPLE_ATTRS_CTE}, {NAMES_CTE}")

#: Enriched fields of the accepted runs.
FIELDS_CTE = f"""{ACCEPTED_CTE}, {ENRICHED_CTE},
fields AS (SELECT a.study_accession, a.run_prefix AS run_accession, a.prep_type, e.field, e.w.value AS value,
                  e.w.source AS source
           FROM accepted a JOIN enriched e ON e.run_accession = a.run_prefix)"""

PREP_TYPES_SQL = f"""WITH {RUNS_CTE}, {EXPERIMENTS_CTE}, {EXPERIMENT_ATTRS_CTE}, {TARGET_GENES_CTE}
SELECT run_accession, library_strategy, target_gene, {PREP_TYPE_EXPR} AS prep_type
FROM runs LEFT JOIN target_genes USING (experiment_accession)"""

ILLUMINA_PREP_FILES_SQL = f"""WITH {RUNS_CTE}, {EXPERIMENTS_CTE}, {EXPERIMENT_ATTRS_CTE}, {TARGET_GENES_CTE},
typed AS (SELECT study_accession, secondary_sample_accession AS sample_name, run_accession, report_line,
                 {PREP_TYPE_EXPR} AS prep_type
          FROM runs LEFT JOIN target_genes USING (experiment_accession)
          WHERE lower(instrument_platform) = 'illumina'),
{_prep_files(250)}
SELECT study_accession, sample_name, run_accession AS run_prefix, prep_file, part FROM parted"""

ACCEPTED_RUNS_SQL = f"""WITH {_IMPORT_CTES}, {ACCEPTED_CTE}
SELECT * FROM accepted"""

EXPERIMENT_ITEMS_SQL = f"""WITH {EXPERIMENTS_CTE}, {EXPERIMENT_ATTRS_CTE}
SELECT accession, pos, field, value, 'prep' AS level FROM exp_attrs"""

SAMPLE_ITEMS_SQL = f"""WITH {SAMPLES_CTE}, {SAMPLE_ATTRS_CTE}
SELECT accession, pos, field, value, 'sample' AS level FROM sample_attrs"""

HOST_FIELDS_SQL = f"""WITH {SAMPLES_CTE}, {SAMPLE_ATTRS_CTE}
SELECT field, count(DISTINCT accession) AS n_samples FROM sample_attrs WHERE regexp_matches(field, '^host') GROUP BY 1"""

WIDE_SAMPLE_SHEET_SQL = f"""WITH {SAMPLES_CTE}, {SAMPLE_ATTRS_CTE}
SELECT s.accession,
  {", ".join(f"arg_max(a.value, a.pos) FILTER (WHERE a.field = '{f}') AS {f}" for f in PIVOT_FIELDS)}
FROM samples s LEFT JOIN sample_attrs a USING (accession) GROUP BY s.accession"""

SAMPLE_TYPES_SQL = f"""WITH {SAMPLES_CTE}, {SAMPLE_ATTRS_CTE},
lookup AS ({TYPE_LOOKUP_SQL}),
own AS (SELECT accession,
               {", ".join(f"arg_max(value, pos) FILTER (WHERE field = '{f}') AS {f}"
                          for f in ["sample_type", "empo_1", "empo_2", "empo_3"])}
        FROM sample_attrs GROUP BY accession)
SELECT o.accession, o.sample_type, l.simple_sample_type,
       coalesce(o.empo_1, l.empo_1) AS qiita_empo_1, coalesce(o.empo_2, l.empo_2) AS qiita_empo_2,
       coalesce(o.empo_3, l.empo_3) AS qiita_empo_3
FROM own o LEFT JOIN lookup l USING (sample_type) WHERE o.sample_type IS NOT NULL"""

ENRICHED_RUNS_SQL = f"""WITH {_IMPORT_CTES}, {ENRICHED_CTE}
SELECT run_accession, field, w.value AS value, w.source AS source FROM enriched"""

SHEET_ROUTING_SQL = f"""WITH {_IMPORT_CTES}, {FIELDS_CTE}
SELECT study_accession, field,
       CASE WHEN field IN ({", ".join("'" + f + "'" for f in imp.PREP_FIELDS)}) OR bool_or(source = 'prep')
            THEN 'prep' ELSE 'sample' END AS sheet
FROM fields GROUP BY study_accession, field"""

FILLED_FIELDS_SQL = f"""WITH {_IMPORT_CTES}, {FIELDS_CTE}
SELECT study_accession, field, count(value) AS n_filled FROM fields GROUP BY ALL HAVING count(value) > 0"""

AMPLICON_PLACEHOLDERS_SQL = f"""WITH {_IMPORT_CTES}, {FIELDS_CTE},
wanted AS (SELECT study_accession, run_prefix AS run_accession,
                  unnest(['target_gene', 'target_subfragment', 'primer']) AS field
           FROM accepted WHERE prep_type IN ('16S', 'ITS', '18S'))
SELECT w.run_accession, w.field, 'XXEBIXX' AS value FROM wanted w
WHERE NOT EXISTS (SELECT 1 FROM fields f WHERE f.study_accession = w.study_accession AND f.field = w.field)"""


def _first_text_sql(body: str, tag: str) -> str:
    return _decode_sql(f"regexp_extract_all({body}, '(?s)<{tag}>([^<]*)</{tag}>', 1)[1]")


def _alias_sql(body: str, element: str) -> str:
    double = f"regexp_extract_all({body}, '<{element}\\b[^>]*\\balias=\"([^\"]*)\"', 1)[1]"
    single = f"regexp_extract_all({body}, '<{element}\\b[^>]*\\balias=''([^'']*)''', 1)[1]"
    return _decode_sql(f"coalesce({double}, {single})")


_STUDY_PATTERN = r"(?s)^\s*(<\?xml[^>]*\?>\s*)?<STUDY_SET[^>]*>.*<STUDY[ >].*</STUDY>\s*</STUDY_SET>\s*$"
_PROJECT_PATTERN = r"(?s)^\s*(<\?xml[^>]*\?>\s*)?<PROJECT_SET[^>]*>.*<PROJECT[ >].*</PROJECT>\s*</PROJECT_SET>\s*$"
_STUDY_FRAGMENT = r"(?s)(<STUDY[ >].*?</STUDY>)"

#: Study and project documents: latest parseable body, a bare <STUDY> fragment cut from its line.
STUDY_DOCS_CTE = f"""study_bodies AS (
  SELECT accession, fetched_at,
         CASE WHEN regexp_matches(xml, '{_STUDY_PATTERN}') THEN xml
              WHEN regexp_extract(xml, '{_STUDY_FRAGMENT}', 1) <> ''
                THEN regexp_extract(xml, '{_STUDY_FRAGMENT}', 1) END AS body
  FROM xml_documents WHERE doc_kind = 'study'),
study_docs AS (
  SELECT accession, 'study' AS kind, arg_max(body, fetched_at) AS body FROM study_bodies
  WHERE body IS NOT NULL GROUP BY accession
  UNION ALL
  SELECT accession, 'project', arg_max(xml, fetched_at) FROM xml_documents
  WHERE doc_kind = 'project' AND regexp_matches(xml, '{_PROJECT_PATTERN}') GROUP BY accession),
parsed_studies AS (
  SELECT accession, kind,
         CASE WHEN kind = 'study' THEN {_alias_sql('body', 'STUDY')} ELSE {_alias_sql('body', 'PROJECT')} END
           AS alias,
         {_first_text_sql('body', 'PRIMARY_ID')} AS primary_id,
         {_first_text_sql('body', 'SECONDARY_ID')} AS secondary_id,
         coalesce({_first_text_sql('body', 'STUDY_TITLE')}, {_first_text_sql('body', 'TITLE')}) AS title,
         coalesce({_first_text_sql('body', 'STUDY_ABSTRACT')}, {_first_text_sql('body', 'ABSTRACT')}) AS abstract,
         coalesce({_first_text_sql('body', 'STUDY_DESCRIPTION')}, {_first_text_sql('body', 'DESCRIPTION')})
           AS description
  FROM study_docs),
study_ids AS (
  SELECT a.study_accession, p.secondary_id AS study_id, s.secondary_id AS primary_ebi_id,
         s.primary_id AS secondary_ebi_id
  FROM (SELECT DISTINCT study_accession FROM run_reports) a
  LEFT JOIN parsed_studies p ON p.kind = 'project' AND p.accession = a.study_accession
  LEFT JOIN parsed_studies s ON s.kind = 'study' AND s.accession = p.secondary_id)"""

STUDY_DOCUMENTS_SQL = f"""WITH {STUDY_DOCS_CTE}
SELECT accession, kind, alias, primary_id, secondary_id, title, abstract, description FROM parsed_studies"""

STUDY_IDS_SQL = f"""WITH {STUDY_DOCS_CTE}
SELECT * FROM study_ids"""

STUDY_CONFIG_FIELDS_SQL = f"""WITH {STUDY_DOCS_CTE}
SELECT i.study_accession, coalesce(s.title, p.title, 'XXEBIXX') AS study_title,
       coalesce(s.alias, p.alias, 'XXEBIXX') AS study_alias,
       coalesce(s.abstract, p.description, 'XXEBIXX') AS study_abstract,
       coalesce(s.description, 'XXEBIXX') AS study_description
FROM study_ids i
LEFT JOIN parsed_studies p ON p.kind = 'project' AND p.accession = i.study_accession
LEFT JOIN parsed_studies s ON s.kind = 'study' AND s.accession = i.study_id"""


PREP_SHEET_CELLS_SQL = f"""WITH {_IMPORT_CTES}, {FIELDS_CTE},
routing AS (SELECT study_accession, field FROM fields GROUP BY study_accession, field
            HAVING field IN ({", ".join("'" + f + "'" for f in imp.PREP_FIELDS)}) OR bool_or(source = 'prep')),
wanted AS (SELECT study_accession, run_prefix AS run_accession,
                  unnest(['target_gene', 'target_subfragment', 'primer']) AS field
           FROM accepted WHERE prep_type IN ('16S', 'ITS', '18S')),
placeholders AS (SELECT w.run_accession, w.field, 'XXEBIXX' AS value FROM wanted w
                 WHERE NOT EXISTS (SELECT 1 FROM fields f WHERE f.study_accession = w.study_accession
                                   AND f.field = w.field)),
cells AS (
  SELECT f.run_accession, f.field, f.value FROM fields f
  JOIN routing r ON r.study_accession = f.study_accession AND r.field = f.field
  UNION ALL SELECT run_accession, field, value FROM placeholders
  UNION ALL SELECT run_prefix, 'sample_name', sample_name FROM accepted)
SELECT a.study_accession, a.prep_file, a.part, a.run_prefix, a.sample_name, c.field, c.value
FROM cells c JOIN accepted a ON a.run_prefix = c.run_accession WHERE c.value IS NOT NULL"""

_RAW_TAG = _decode_sql("regexp_extract(b, '(?s)<TAG>([^<]*)</TAG>', 1)")

#: Raw attribute tags of the usable sample and experiment documents.
RAW_TAGS_CTE = f"""{SAMPLES_CTE}, {EXPERIMENTS_CTE},
sample_tags AS (SELECT DISTINCT {_RAW_TAG} AS tag FROM (
  SELECT unnest(regexp_extract_all(xml, '(?s)<SAMPLE_ATTRIBUTE>(.*?)</SAMPLE_ATTRIBUTE>', 1)) AS b FROM samples)),
experiment_tags AS (SELECT DISTINCT {_RAW_TAG} AS tag FROM (
  SELECT unnest(regexp_extract_all(xml, '(?s)<EXPERIMENT_ATTRIBUTE>(.*?)</EXPERIMENT_ATTRIBUTE>', 1)) AS b
  FROM experiments))"""

SCRUBBED_TAGS_SQL = f"""WITH {RAW_TAGS_CTE}
SELECT tag, {scrub_sql('tag')} AS once, {scrub_sql(scrub_sql('tag'))} AS twice
FROM (SELECT tag FROM sample_tags UNION SELECT tag FROM experiment_tags)"""

_SPLIT_CAPS = ("CASE WHEN array_to_string(regexp_extract_all(tag, '[A-Z][^A-Z]*'), '_') = '' THEN tag "
               "ELSE array_to_string(regexp_extract_all(tag, '[A-Z][^A-Z]*'), '_') END")

RUNINFO_HEADERS_SQL = f"""WITH {RAW_TAGS_CTE}
SELECT tag, {_SPLIT_CAPS} AS split,
       {scrub_sql(f"replace(replace(replace(replace(replace(lower({_SPLIT_CAPS}), 'i_d', 'id'), 's_r_a', 'sra'), 'e_b_i', 'ebi'), 's_r_r', 'srr'), 'm_b', 'mb')")}
         AS header
FROM sample_tags"""
