"""Readers and a writer for the raw file formats of the workflows.

The jobs read Parquet tables; these functions land the original formats as
the same tables: run-info CSV, QIIME sample sheets, wide ``#OTU ID``
feature tables, BIOM JSON, FASTQ text, FASTA, QC reports, and headed TSV
output. Every reader records where a row came from (file path and position)
so that order-sensitive steps can use it, and no reader gathers a file on
the driver: only headers (schemas) are read there.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from amplicore.functions.text import runinfo_header
from amplicore.sources.features import TYPES_ROW


def _renamed(df: DataFrame, names: list[str]) -> DataFrame:
    return df.toDF(*names)


def read_runinfo(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Run-info CSV with CamelCase headers renamed to the importer's column names.

    Headers are converted with the same Column expression the jobs use, over
    a one-column frame of header texts; blank lines are skipped.
    """
    raw = spark.read.csv(paths, header=True, inferSchema=False)
    headers = spark.createDataFrame([(c,) for c in raw.columns], "tag string")
    names = [r["h"] for r in headers.select(runinfo_header(F.col("tag")).alias("h")).collect()]
    out = _renamed(raw, names)
    return out.where(F.coalesce(*[F.col(c).isNotNull() for c in names]) if names else F.lit(True))


def read_sample_sheet(spark: SparkSession, path: str, table_id: str | None = None) -> DataFrame:
    """QIIME sample sheet (TSV): lower-case headers, ``#sampleid`` as ``sample_name``,
    the type-declaration row dropped; values stay text."""
    raw = spark.read.csv(path, sep="\t", header=True, inferSchema=False)
    names = ["sample_name" if c.lower() in ("#sampleid", "sampleid", "sample_name", "#sample_name")
             else c.lower() for c in raw.columns]
    out = _renamed(raw, names).where(F.col("sample_name") != TYPES_ROW)
    return out.withColumn("table_id", F.lit(table_id)) if table_id else out


def read_wide_feature_table(spark: SparkSession, path: str, table_id: str) -> DataFrame:
    """Wide ``#OTU ID`` TSV -> long non-zero cells ``(table_id, feature_id, sample_id, value)``.

    The header line is read as a schema; body lines are split and exploded
    with their positions on the executors.
    """
    header = spark.read.text(path).first()["value"].split("\t")
    samples = header[1:]
    lines = spark.read.text(path).where(~F.col("value").startswith(header[0] + "\t"))
    parts = lines.select(F.split("value", "\t").alias("p"))
    cells = parts.select(F.col("p")[0].alias("feature_id"),
                         F.posexplode(F.slice("p", 2, len(samples))).alias("i", "v"))
    ids = F.array(*[F.lit(s) for s in samples])
    return (cells.select(F.lit(table_id).alias("table_id"), "feature_id",
                         F.element_at(ids, F.col("i") + 1).alias("sample_id"),
                         F.col("v").cast("double").alias("value"))
            .where(F.col("value") != 0))


def read_biom_json(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """BIOM tables in JSON encoding -> long cells; the table id is the file's ``id``.

    Sparse ``data`` entries ``[row, column, value]`` are joined to the row
    (feature) and column (sample) ids by position.
    """
    docs = spark.read.json(paths, multiLine=True).select(
        F.coalesce(F.col("id"), F.input_file_name()).alias("table_id"),
        F.col("rows.id").alias("feature_ids"), F.col("columns.id").alias("sample_ids"), "data")
    entries = docs.select("table_id", "feature_ids", "sample_ids", F.explode("data").alias("d"))
    return entries.select(
        "table_id",
        F.element_at("feature_ids", F.col("d")[0].cast("int") + 1).alias("feature_id"),
        F.element_at("sample_ids", F.col("d")[1].cast("int") + 1).alias("sample_id"),
        F.col("d")[2].cast("double").alias("value")).where(F.col("value") != 0)


def read_fastq_text(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """FASTQ text (plain or gzipped) -> ``(file_name, record_no, read_name, seq, qual)``.

    A large plain file is read in many pieces. The lines of each piece are
    counted, and the counts of the earlier pieces of a file give the number of
    each line in it, so the four lines of a record meet wherever the file was
    cut. Only the position within the record decides what a line is: quality
    lines may start with '@'.
    """
    lines = spark.read.text(paths).select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file_name"),
                                          F.col("_metadata.file_block_start").alias("piece"), F.monotonically_increasing_id().alias("o"), "value")
    pieces = lines.groupBy("path", "piece").agg(F.count(F.lit(1)).alias("n"), F.min("o").alias("first"))
    before = Window.partitionBy("path").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    shifts = pieces.select("path", "piece", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    numbered = lines.join(shifts, ["path", "piece"]).withColumn("n", F.col("o") + F.col("shift"))
    part = lambda k: F.max(F.when(F.col("n") % 4 == k, F.col("value")))
    return (numbered.groupBy("path", "file_name", F.floor(F.col("n") / 4).alias("record_no"))
            .agg(part(0).alias("read_name"), part(1).alias("seq"), part(3).alias("qual"))
            .select("file_name", "record_no", "read_name", "seq", "qual"))


def read_delimited(spark: SparkSession, paths: list[str] | str, columns: list[str], sep: str = "\t") -> DataFrame:
    """Headed text tables as ``columns``, all text, found by the names in each file's own header.

    Columns may stand in any order and differ between files; one that a file
    lacks is null, as is an empty cell. White space stays. Quoted cells may hold
    separators, doubled quotes and line breaks. Every row has its file in
    ``path`` and its place there in ``line_no``, counted from 0. A file is read
    by one task, as only its start tells where its quoted cells end.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        schema = pa.schema([("path", pa.string()), ("line_no", pa.int64()), *((c, pa.string()) for c in columns)])
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"].to_pylist()):
                rows = csv.DictReader(io.StringIO(content.decode("utf-8-sig"), newline=""), delimiter=sep)
                for start in count(0, 10_000):
                    lot = [{"path": path, "line_no": start + i} | {c: row.get(c) or None for c in columns} for i, row in enumerate(islice(rows, 10_000))]
                    if not lot:
                        break
                    yield pa.RecordBatch.from_pylist(lot, schema)

    found = spark.read.format("binaryFile").load(paths).select("path", "content")
    return found.mapInArrow(parse, ", ".join(["path string", "line_no long", *(f"`{c}` string" for c in columns)]))


def read_fasta(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """FASTA -> ``(seq_id, seq)``; records are split on '>' and body lines joined."""
    records = spark.read.option("lineSep", ">").text(paths).where(F.trim("value") != "")
    lines = records.select(F.split(F.col("value"), "\n").alias("l"))
    return lines.select(F.trim(F.col("l")[0]).alias("seq_id"),
                        F.array_join(F.slice("l", 2, 1 << 30), "").alias("seq"))


def read_qc_report(spark: SparkSession, path: str) -> DataFrame:
    """Per-file QC report (TSV): ``Sample`` and ``Total Sequences`` as ``(sample, n_reads)``."""
    raw = spark.read.csv(path, sep="\t", header=True)
    return raw.select(F.col("Sample").alias("sample"), F.col("`Total Sequences`").cast("long").alias("n_reads"))


def write_table(df: DataFrame, out_dir: str, file_name: str, order: list[str] | None = None) -> list[str]:
    """Write ``df`` as one headed TSV file ``out_dir/file_name``; cells with tabs,
    newlines or quotes are quoted."""
    from amplicore.operators.sheets import tsv_cell, write_named_files

    order_col = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (order or df.columns)])
    body = df.select(F.lit(file_name).alias("file_name"), F.concat(F.lit("1"), order_col).alias("line_ord"),
                     F.concat_ws("\t", *[tsv_cell(F.col(c)) for c in df.columns]).alias("line"))
    header = df.sparkSession.createDataFrame([(file_name, "0", "\t".join(df.columns))],
                                             "file_name string, line_ord string, line string")
    return write_named_files(body.unionByName(header), out_dir)
