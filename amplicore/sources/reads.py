"""Sequencing reads and aligner output as typed tables.

FASTQ records arrive already landed as rows ``(file_name, record_no,
read_name, seq, qual, landed_at)``; file names carry the run, the mate and
the processing stage. SAM output arrives as raw text lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Raw files: ``<run>.fastq.gz`` (single end) and ``<run>_<n>.fastq.gz`` (mates).
RAW_SINGLE = r"^([^._/]+)\.fastq\.gz$"
RAW_MATE = r"^([^._/]+)_([0-9]+)\.fastq\.gz$"
#: Processed files: ``<base>.R<n>.fastp.fastq.gz`` and ``<base>.R<n>.filtered.fastq.gz``.
STAGE_FILE = r"^(.+)\.R([0-9]+)\.(fastp|filtered)\.fastq\.gz$"

STAGE_NAMES = {"fastp": "post_qc", "filtered": "non_human"}
STAGE_SUFFIX = {"post_qc": "fastp", "non_human": "filtered"}
STAGE_ORDER = {"raw": 0, "post_qc": 1, "non_human": 2}


def _match(c: Column, pattern: str) -> Column:
    return c.rlike(pattern)


def file_run(c: Column) -> Column:
    """Run accession of a read file name, or null."""
    stage_base = F.regexp_extract(c, STAGE_FILE, 1)
    return (F.when(_match(c, STAGE_FILE), F.substring_index(stage_base, "_", 1))
            .when(_match(c, RAW_MATE), F.regexp_extract(c, RAW_MATE, 1))
            .when(_match(c, RAW_SINGLE), F.regexp_extract(c, RAW_SINGLE, 1)))


def file_mate(c: Column) -> Column:
    """Mate number: 0 for a single raw file, else the file's number."""
    return (F.when(_match(c, STAGE_FILE), F.regexp_extract(c, STAGE_FILE, 2).cast("int"))
            .when(_match(c, RAW_MATE), F.regexp_extract(c, RAW_MATE, 2).cast("int"))
            .when(_match(c, RAW_SINGLE), F.lit(0)))


def file_stage(c: Column) -> Column:
    """``raw``, ``post_qc`` or ``non_human``; suffixes are matched literally."""
    kind = F.regexp_extract(c, STAGE_FILE, 3)
    return (F.when(_match(c, STAGE_FILE),
                   F.when(kind == "fastp", F.lit("post_qc")).otherwise(F.lit("non_human")))
            .when(_match(c, RAW_MATE) | _match(c, RAW_SINGLE), F.lit("raw")))


def stage_file_name(run: Column, stage: str, mate: Column) -> Column:
    """``<run>.R<n>.<fastp|filtered>.fastq.gz``; single-end reads are mate 1."""
    n = F.when(mate == 0, F.lit(1)).otherwise(mate)
    return F.format_string(f"%s.R%d.{STAGE_SUFFIX[stage]}.fastq.gz", run, n)


def file_stages(reads: DataFrame) -> DataFrame:
    """Each distinct file name with its run, mate and stage (null when unknown)."""
    names = reads.select("file_name").distinct()
    c = F.col("file_name")
    return names.select("file_name", file_run(c).alias("run_accession"), file_mate(c).alias("mate"),
                        file_stage(c).alias("stage"))


def _problems(c_name: Column, seq: Column, qual: Column, file_name: Column) -> Column:
    return F.filter(F.array(
        F.when(file_stage(file_name).isNull() | (file_stage(file_name) != "raw"), F.lit("file_name")),
        F.when(~c_name.startswith("@"), F.lit("read_name")),
        F.when(~seq.rlike(r"^[ACGTN]*\z"), F.lit("seq_chars")),
        F.when(F.length(qual) != F.length(seq), F.lit("qual_length")),
        F.when(~qual.rlike(r"^[!-~]*\z"), F.lit("qual_chars")),
    ), lambda x: x.isNotNull())


def _checked(raw: DataFrame) -> DataFrame:
    """Distinct records with their list of problems.

    Rows equal in ``(file_name, record_no)`` are copies, so the de-duplication
    is keyed on those two short columns instead of the sequences.
    """
    rows = raw.dropDuplicates(["file_name", "record_no"])
    return rows.withColumn("problems", _problems(F.col("read_name"), F.col("seq"), F.col("qual"),
                                                 F.col("file_name")))


def read_fastq(raw: DataFrame) -> DataFrame:
    """Well-formed raw records ``(run_accession, mate, record_no, read_id, read_name, seq, qual)``."""
    ok = _checked(raw).where(F.size("problems") == 0)
    fn = F.col("file_name")
    return ok.select(
        file_run(fn).alias("run_accession"), file_mate(fn).alias("mate"), "record_no",
        F.substring_index(F.expr("substr(read_name, 2)"), " ", 1).alias("read_id"),
        "read_name", "seq", "qual")


def quarantine(raw: DataFrame) -> DataFrame:
    """Malformed records with the reasons, joined by ';'."""
    bad = _checked(raw).where(F.size("problems") > 0)
    return bad.select("file_name", "record_no", "read_name", "seq", "qual",
                      F.array_join("problems", ";").alias("reason"))


def parse_sam(lines: DataFrame) -> DataFrame:
    """SAM records: header lines dropped, fields split on tab (at least 11)."""
    body = lines.where(~F.col("line").startswith("@")).withColumn("f", F.split("line", "\t"))
    body = body.where(F.size("f") >= 11)
    return body.select("sam_file", "line_no", F.col("f")[0].alias("read_id"),
                       F.col("f")[1].try_cast("int").alias("flag"),
                       F.col("f")[9].alias("seq"), F.col("f")[10].alias("qual"))
