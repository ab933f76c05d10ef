"""Archive run reports as canonical run rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amplicore.sources.files import read_delimited

#: Report columns of a canonical run, in sheet order.
RUN_COLUMNS = [
    "run_accession", "study_accession", "row_ord", "sample_accession", "experiment_accession",
    "platform", "instrument_model", "library_strategy", "library_source", "library_layout",
    "library_name", "scientific_name", "fastq_ftp", "run_prefix", "ebi_import",
]


def distinct_runs(reports: DataFrame) -> DataFrame:
    """One row per run of the raw report table.

    A report fetched twice repeats whole rows, and rows that share a run
    accession are copies, so keying the de-duplication on the accession
    alone is exact while hashing one short column instead of every title.
    """
    return reports.dropDuplicates(["run_accession"])


def read_run_reports(reports: DataFrame) -> DataFrame:
    """Canonical runs: fixed names, text values copied unchanged.

    ``secondary_sample_accession`` becomes ``sample_accession``,
    ``instrument_platform`` becomes ``platform`` and ``report_line`` becomes
    ``row_ord``; ``run_prefix`` repeats the run id and ``ebi_import`` is the
    text ``TRUE``. Ids stay strings.
    """
    runs = distinct_runs(reports)
    return runs.select(
        F.col("run_accession").cast("string"),
        F.col("study_accession").cast("string"),
        F.col("report_line").cast("bigint").alias("row_ord"),
        F.col("secondary_sample_accession").cast("string").alias("sample_accession"),
        F.col("experiment_accession").cast("string"),
        F.col("instrument_platform").cast("string").alias("platform"),
        F.col("instrument_model").cast("string"),
        F.col("library_strategy").cast("string"),
        F.col("library_source").cast("string"),
        F.col("library_layout").cast("string"),
        F.col("library_name").cast("string"),
        F.col("scientific_name").cast("string"),
        F.col("fastq_ftp").cast("string"),
        F.col("run_accession").cast("string").alias("run_prefix"),
        F.lit("TRUE").alias("ebi_import"),
    )


#: Columns of a run report that the import uses.
REPORT_COLUMNS = ["run_accession", "study_accession", "report_line", "secondary_sample_accession", "experiment_accession", "instrument_platform", "instrument_model",
                  "library_strategy", "library_source", "library_layout", "library_name", "scientific_name", "fastq_ftp"]


def read_report_files(spark: SparkSession, paths: list[str] | str, more: list[str] | None = None) -> DataFrame:
    """Tab-separated run reports, one or several files per study, as the table that :func:`read_run_reports` takes.

    ``more`` names further columns to keep.
    """
    rows = read_delimited(spark, paths, [*REPORT_COLUMNS, *(more or [])])
    return rows.drop("path", "line_no").withColumn("report_line", F.col("report_line").cast("long"))


def write_runs(runs: DataFrame, path: str) -> None:
    """Store canonical runs as Parquet partitioned by study."""
    (runs.repartition("study_accession")
         .write.partitionBy("study_accession").parquet(path))


def fastq_manifest(runs: DataFrame) -> DataFrame:
    """One download row per file a run report points to.

    ``fastq_ftp`` holds ``;``-joined paths without a scheme; empty pieces are
    skipped and ``pos`` counts the kept pieces from 0.
    """
    pieces = (runs.where(F.col("fastq_ftp").isNotNull())
              .select("run_accession",
                      F.filter(F.split("fastq_ftp", ";"), lambda p: p != "").alias("pieces")))
    return pieces.select(
        "run_accession",
        F.posexplode("pieces").alias("pos", "piece"),
    ).select(
        "run_accession",
        F.col("pos").cast("int"),
        F.concat(F.lit("ftp://"), "piece").alias("uri"),
        F.substring_index("piece", "/", -1).alias("base_name"),
    )
