"""Read-processing jobs: land, route, trim, filter, screen and count reads.

:class:`ReadProcessing` is the lazy plan over one data folder; the functions
below it are the individual jobs taking ``(spark, data_dir)``. With the
session setting ``amplicore.output.dir`` set, jobs that write files (cleaned
reads, statistics, quarantine, FASTQ exports) write them there.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amplicore.operators import reads as rd
from amplicore.operators.sheets import write_named_files
from amplicore.session import materialize, output_dir, work_folder
from amplicore.sources import reads as src
from amplicore.sources.runs import fastq_manifest, read_run_reports
from amplicore.sources.tables import read_table

K = 31
MIN_HOST_FRACTION = 0.5
MIN_LENGTH = 45

RESULT_COLUMNS = ["run_accession", "route", "raw_reads", "post_qc_reads", "non_human_reads",
                  "frac_non_human_from_raw", "frac_non_human_from_qc"]


def route_survival(routes: DataFrame, stats: DataFrame) -> DataFrame:
    """Read survival of every routed run, with nulls for the stages that its route leaves out."""
    ran = routes.select("run_accession", (F.col("route") != "skip").alias("post_qc_ran"), (F.col("route") == "deplete").alias("non_human_ran"))
    counts = rd.survival(rd.stage_counts(stats), ran)
    return routes.select("run_accession", "route").join(counts, "run_accession").select(*RESULT_COLUMNS)


class ReadProcessing:
    """Reads of one data folder and every cleaning stage, as lazy DataFrames."""

    def __init__(self, spark: SparkSession, data_dir: str, raw: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._raw = raw
        # stages read by several branches are written once under the checkpoint folder
        self.work_dir = work_folder(spark, "reads")

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(df, self.work_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def raw(self) -> DataFrame:
        return self._raw if self._raw is not None else self.table("fastq_reads")

    @cached_property
    def runs(self) -> DataFrame:
        return read_run_reports(self.table("run_reports"))

    @cached_property
    def contigs(self) -> DataFrame:
        return self.table("host_contigs")

    @cached_property
    def reads(self) -> DataFrame:
        return self.keep(src.read_fastq(self.raw), "landed_reads")

    @cached_property
    def routes(self) -> DataFrame:
        return self.keep(rd.route_runs(self.raw, self.runs), "routes")

    @cached_property
    def trimmed(self) -> DataFrame:
        return rd.trim_poly_g(self.reads, self.runs)

    @cached_property
    def filtered(self) -> DataFrame:
        return self.keep(rd.filter_reads(self.trimmed, MIN_LENGTH), "filtered")

    @cached_property
    def screened(self) -> DataFrame:
        return self.keep(rd.screen_host(self.filtered, self.contigs, K, MIN_HOST_FRACTION), "screened")

    def non_human_reads(self, filtered: DataFrame, screened: DataFrame) -> DataFrame:
        """Screen survivors with the sequences and qualities of the filtered reads."""
        return filtered.join(screened.select(*rd.READ_KEY), rd.READ_KEY, "left_semi")

    def staged(self, filtered: DataFrame, non_human: DataFrame) -> DataFrame:
        cols = ["run_accession", "mate", "seq", "qual"]
        return (self.reads.select(*cols, F.lit("raw").alias("stage"))
                .unionByName(filtered.select(*cols, F.lit("post_qc").alias("stage")))
                .unionByName(non_human.select(*cols, F.lit("non_human").alias("stage"))))

    @cached_property
    def stats(self) -> DataFrame:
        return rd.read_stats(self.staged(self.filtered, self.non_human_reads(self.filtered, self.screened)))

    # -- routed processing ------------------------------------------------
    @cached_property
    def routed_filtered(self) -> DataFrame:
        runs = self.routes.where(F.col("route") != "skip").select("run_accession")
        return self.keep(rd.filter_reads(rd.trim_poly_g(self.reads.join(runs, "run_accession", "left_semi"),
                                                        self.runs), MIN_LENGTH), "routed_filtered")

    @cached_property
    def routed_screened(self) -> DataFrame:
        runs = self.routes.where(F.col("route") == "deplete").select("run_accession")
        kept = rd.screen_host(self.routed_filtered.join(runs, "run_accession", "left_semi"),
                              self.contigs, K, MIN_HOST_FRACTION)
        return self.keep(self.non_human_reads(self.routed_filtered, kept), "routed_screened")

    @cached_property
    def routed_stats(self) -> DataFrame:
        return rd.read_stats(self.staged(self.routed_filtered, self.routed_screened))

    def processed(self) -> DataFrame:
        return route_survival(self.routes, self.routed_stats)

    def write_outputs(self, out_dir: str, result: DataFrame) -> None:
        """Cleaned reads per run, stage and mate; statistics; quarantine; prep counts."""
        cleaned = (self.routed_filtered.withColumn("stage", F.lit("post_qc"))
                   .unionByName(self.routed_screened.withColumn("stage", F.lit("non_human")),
                                allowMissingColumns=True))
        (cleaned.repartition("stage", "run_accession", "mate").write
         .partitionBy("stage", "run_accession", "mate").parquet(os.path.join(out_dir, "cleaned_reads")))
        self.routed_stats.write.parquet(os.path.join(out_dir, "read_stats"))
        src.quarantine(self.raw).write.parquet(os.path.join(out_dir, "quarantine"))
        prep = self.runs.select("run_prefix", "study_accession", "sample_accession")
        rd.attach_read_counts(prep, result.drop("route")).write.parquet(
            os.path.join(out_dir, "prep_read_counts"))


def _job(spark: SparkSession, data_dir: str) -> ReadProcessing:
    return ReadProcessing(spark, data_dir)


def read_fastq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed records; with an output folder, reads and quarantine are stored."""
    job = _job(spark, data_dir)
    target = output_dir(spark, "read_fastq")
    if target:
        job.reads.write.partitionBy("run_accession").parquet(os.path.join(target, "reads"))
        src.quarantine(job.raw).write.parquet(os.path.join(target, "quarantine"))
    return job.reads.select("run_accession", "mate", "record_no", "read_id", "seq", "qual")


def file_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.file_stages(read_table(spark, data_dir, "fastq_reads"))


def pending_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = read_run_reports(read_table(spark, data_dir, "run_reports"))
    return rd.pending_downloads(fastq_manifest(runs), read_table(spark, data_dir, "fastq_reads"))


def drop_failed_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = read_run_reports(read_table(spark, data_dir, "run_reports")).where(F.col("fastq_ftp").isNotNull())
    pending = rd.pending_downloads(fastq_manifest(runs), read_table(spark, data_dir, "fastq_reads"))
    return rd.drop_failed_samples(runs, pending).select("run_accession", "study_accession", "sample_accession")


def route_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _job(spark, data_dir).routes


def trim_poly_g(spark: SparkSession, data_dir: str) -> DataFrame:
    return _job(spark, data_dir).trimmed.select("run_accession", "mate", "record_no", "seq", "qual", "trimmed")


def cut_adapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trimmed reads without the common sequencing adapter."""
    return rd.cut_adapters(_job(spark, data_dir).trimmed, "AGATCGGAAGAGC").select(
        "run_accession", "mate", "record_no", "seq", "qual", "adapter_pos", "kept")


def filter_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    return _job(spark, data_dir).filtered.select("run_accession", "mate", "record_no", "seq", "qual")


def screen_host(spark: SparkSession, data_dir: str) -> DataFrame:
    return _job(spark, data_dir).screened


def keep_unmapped(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.keep_unmapped(src.parse_sam(read_table(spark, data_dir, "sam_records")))


def read_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _job(spark, data_dir).stats


def read_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    job = _job(spark, data_dir)
    ran = job.reads.select("run_accession").distinct().select(
        "run_accession", F.lit(True).alias("post_qc_ran"), F.lit(True).alias("non_human_ran"))
    return rd.survival(rd.stage_counts(job.stats), ran)


def process_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed cleaning and read survival per run; outputs stored with an output folder."""
    job = _job(spark, data_dir)
    result = job.processed()
    target = output_dir(spark, "process_reads")
    if target:
        job.write_outputs(os.path.join(target, "reads"), result)
    return result


def write_fastq_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record counts of the cleaned FASTQ files; with an output folder they are written, gzipped."""
    job = _job(spark, data_dir)
    non_human = job.non_human_reads(job.filtered, job.screened)
    lines = rd.fastq_lines(job.filtered, "post_qc").unionByName(rd.fastq_lines(non_human, "non_human"))
    target = output_dir(spark, "write_fastq_files")
    if target:
        write_named_files(lines, os.path.join(target, "fastq"), compression="gzip")
    counts = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_records"))
    c = F.col("file_name")
    return counts.select("file_name", src.file_run(c).alias("run_accession"), src.file_stage(c).alias("stage"),
                         src.file_mate(c).alias("mate"), "n_records")


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over the input tables stating what the jobs above return; the
# tests compare each job with its statement.

UNMAPPED_RECORDS_SQL = """WITH fields AS (
  SELECT sam_file, line_no, string_split(line, chr(9)) AS f FROM sam_records WHERE NOT starts_with(line, '@')),
records AS (SELECT sam_file, line_no, f[1] AS read_id, TRY_CAST(f[2] AS INTEGER) AS flag, f[10] AS seq, f[11] AS qual
            FROM fields WHERE len(f) >= 11)
SELECT * FROM records
WHERE (flag & 256) = 0 AND CASE WHEN (flag & 1) <> 0 THEN (flag & 12) = 12 ELSE (flag & 4) = 4 END"""

READ_FILE_STAGES_SQL = """SELECT file_name,
  CASE WHEN regexp_matches(file_name, '^(.+)\\.R([0-9]+)\\.(fastp|filtered)\\.fastq\\.gz$')
         THEN split_part(regexp_extract(file_name, '^(.+)\\.R([0-9]+)\\.(fastp|filtered)\\.fastq\\.gz$', 1), '_', 1)
       WHEN regexp_matches(file_name, '^([^._/]+)_([0-9]+)\\.fastq\\.gz$')
         THEN regexp_extract(file_name, '^([^._/]+)_([0-9]+)\\.fastq\\.gz$', 1)
       WHEN regexp_matches(file_name, '^([^._/]+)\\.fastq\\.gz$')
         THEN regexp_extract(file_name, '^([^._/]+)\\.fastq\\.gz$', 1) END AS run_accession,
  CASE WHEN regexp_matches(file_name, '^(.+)\\.R([0-9]+)\\.(fastp|filtered)\\.fastq\\.gz$')
         THEN CAST(regexp_extract(file_name, '^(.+)\\.R([0-9]+)\\.(fastp|filtered)\\.fastq\\.gz$', 2) AS INTEGER)
       WHEN regexp_matches(file_name, '^([^._/]+)_([0-9]+)\\.fastq\\.gz$')
         THEN CAST(regexp_extract(file_name, '^([^._/]+)_([0-9]+)\\.fastq\\.gz$', 2) AS INTEGER)
       WHEN regexp_matches(file_name, '^([^._/]+)\\.fastq\\.gz$') THEN 0 END AS mate,
  CASE WHEN regexp_matches(file_name, '\\.R[0-9]+\\.fastp\\.fastq\\.gz$') AND regexp_matches(file_name, '^(.+)\\.R([0-9]+)\\.(fastp|filtered)\\.fastq\\.gz$') THEN 'post_qc'
       WHEN regexp_matches(file_name, '^(.+)\\.R([0-9]+)\\.(fastp|filtered)\\.fastq\\.gz$') THEN 'non_human'
       WHEN regexp_matches(file_name, '^([^._/]+)(_[0-9]+)?\\.fastq\\.gz$') THEN 'raw' END AS stage
FROM (SELECT DISTINCT file_name FROM fastq_reads)"""

_WELL_FORMED = """SELECT * FROM (SELECT DISTINCT ON (file_name, record_no) * FROM fastq_reads)
  WHERE starts_with(read_name, '@') AND regexp_full_match(seq, '[ACGTN]*') AND length(qual) = length(seq)
    AND regexp_full_match(qual, '[!-~]*')
    AND regexp_matches(file_name, '^([^._/]+)(_[0-9]+)?\\.fastq\\.gz$')"""

LANDED_READS_SQL = f"""SELECT regexp_extract(file_name, '^([^._/]+)', 1) AS run_accession,
  CASE WHEN regexp_matches(file_name, '_[0-9]+\\.fastq\\.gz$')
       THEN CAST(regexp_extract(file_name, '_([0-9]+)\\.fastq\\.gz$', 1) AS INTEGER) ELSE 0 END AS mate,
  record_no, split_part(substr(read_name, 2), ' ', 1) AS read_id, seq, qual
FROM ({_WELL_FORMED})"""

POLY_G_TRIMMED_SQL = f"""WITH reads AS ({LANDED_READS_SQL}),
models AS (SELECT DISTINCT run_accession, instrument_model FROM run_reports),
cut AS (SELECT r.*, CASE WHEN m.instrument_model IN ('Illumina MiniSeq', 'Illumina NovaSeq 6000', 'NextSeq 500', 'NextSeq 550')
                          AND length(regexp_extract(r.seq, 'G+$')) >= 10 THEN length(regexp_extract(r.seq, 'G+$'))
                          ELSE 0 END AS trimmed
        FROM reads r LEFT JOIN models m USING (run_accession))
SELECT run_accession, mate, record_no, substr(seq, 1, length(seq) - trimmed) AS seq,
       substr(qual, 1, length(qual) - trimmed) AS qual, trimmed::INT AS trimmed FROM cut"""

QUALITY_FILTERED_SQL = f"""WITH t AS ({POLY_G_TRIMMED_SQL}),
flagged AS (SELECT *, length(seq) >= 45 AND length(seq) - length(replace(seq, 'N', '')) <= 5
                      AND length(qual) - length(regexp_replace(qual, '[!-/]', '', 'g')) <= 0.4 * length(qual) AS ok
            FROM t)
SELECT run_accession, mate, record_no, seq, qual FROM flagged f
WHERE NOT EXISTS (SELECT 1 FROM flagged g WHERE g.run_accession = f.run_accession AND g.record_no = f.record_no
                  AND NOT g.ok)"""

_MANIFEST = """WITH runs AS (SELECT DISTINCT run_accession, study_accession, secondary_sample_accession, fastq_ftp
              FROM run_reports WHERE fastq_ftp IS NOT NULL),
pieces AS (SELECT run_accession, list_filter(string_split(fastq_ftp, ';'), lambda p: p <> '') AS lst FROM runs),
manifest AS (SELECT run_accession, unnest(range(len(lst)))::INT AS pos, 'ftp://' || unnest(lst) AS uri,
                    regexp_extract(unnest(lst), '[^/]*$') AS base_name FROM pieces),
landed AS (SELECT DISTINCT file_name FROM fastq_reads),
later AS (SELECT DISTINCT split_part(regexp_extract(file_name, '^(.+)\\.R([0-9]+)\\.(fastp|filtered)\\.fastq\\.gz$', 1), '_', 1) AS run_accession,
                 greatest(CAST(regexp_extract(file_name, '^(.+)\\.R([0-9]+)\\.(fastp|filtered)\\.fastq\\.gz$', 2) AS INTEGER), 1) AS m
          FROM landed WHERE regexp_matches(file_name, '^(.+)\\.R([0-9]+)\\.(fastp|filtered)\\.fastq\\.gz$')),
pending AS (
  SELECT m.* FROM manifest m
  WHERE m.base_name NOT IN (SELECT file_name FROM landed)
    AND NOT EXISTS (SELECT 1 FROM later l WHERE l.run_accession = m.run_accession AND l.m = greatest(
          CASE WHEN regexp_matches(m.base_name, '_[0-9]+\\.fastq\\.gz$')
               THEN CAST(regexp_extract(m.base_name, '_([0-9]+)\\.fastq\\.gz$', 1) AS INTEGER) ELSE 0 END, 1)))"""

PENDING_DOWNLOADS_SQL = _MANIFEST + """
SELECT run_accession, pos, uri, base_name FROM pending"""

SURVIVING_SAMPLE_RUNS_SQL = _MANIFEST + """,
failed AS (SELECT DISTINCT r.study_accession, r.secondary_sample_accession FROM runs r
           JOIN (SELECT DISTINCT run_accession FROM pending) p USING (run_accession))
SELECT r.run_accession, r.study_accession, r.secondary_sample_accession AS sample_accession FROM runs r
WHERE NOT EXISTS (SELECT 1 FROM failed f WHERE f.study_accession = r.study_accession
                  AND f.secondary_sample_accession = r.secondary_sample_accession)"""

RUN_ROUTES_SQL = """WITH files AS (
  SELECT regexp_extract(file_name, '^([^._/]+)', 1) AS run_accession, count(DISTINCT file_name)::INT AS n_files
  FROM fastq_reads WHERE regexp_matches(file_name, '^([^._/]+)(_[0-9]+)?\\.fastq\\.gz$') GROUP BY 1),
runs AS (SELECT DISTINCT run_accession, library_strategy FROM run_reports)
SELECT f.run_accession, f.n_files, r.library_strategy,
  CASE WHEN f.n_files <= 2 AND r.library_strategy IN ('WGS', 'WGA', 'WXS', 'ChIP-Seq', 'RNA-Seq') THEN 'deplete'
       ELSE 'quality_only' END AS route,
  CASE WHEN f.n_files <= 2 AND r.library_strategy IN ('WGS', 'WGA', 'WXS', 'ChIP-Seq', 'RNA-Seq') THEN NULL
       WHEN f.n_files > 2 THEN 'too_many_files' ELSE 'strategy' END AS reason
FROM files f LEFT JOIN runs r USING (run_accession)"""

_SCREEN_CTES = f"""WITH filtered AS ({QUALITY_FILTERED_SQL}),
host_positions AS (SELECT seq, unnest(range(1, length(seq) - 29)) AS p FROM host_contigs),
host AS (SELECT DISTINCT least(k, reverse(translate(k, 'ACGT', 'TGCA'))) AS kmer
         FROM (SELECT substr(seq, p, 31) AS k FROM host_positions) WHERE strpos(k, 'N') = 0),
read_positions AS (SELECT run_accession, mate, record_no, seq, unnest(range(1, length(seq) - 29)) AS p FROM filtered),
read_kmers AS (SELECT run_accession, mate, record_no, least(k, reverse(translate(k, 'ACGT', 'TGCA'))) AS kmer
               FROM (SELECT run_accession, mate, record_no, substr(seq, p, 31) AS k FROM read_positions)
               WHERE strpos(k, 'N') = 0),
fractions AS (SELECT run_accession, mate, record_no,
                     avg(CASE WHEN h.kmer IS NULL THEN 0.0 ELSE 1.0 END) AS host_fraction
              FROM read_kmers r LEFT JOIN host h USING (kmer) GROUP BY ALL),
scored AS (SELECT f.run_accession, f.mate, f.record_no, x.host_fraction
           FROM filtered f LEFT JOIN fractions x USING (run_accession, mate, record_no)),
host_records AS (SELECT DISTINCT run_accession, record_no FROM scored WHERE host_fraction >= 0.5),
screened AS (SELECT * FROM scored s WHERE NOT EXISTS (
               SELECT 1 FROM host_records h WHERE h.run_accession = s.run_accession AND h.record_no = s.record_no))"""

HOST_SCREENED_READS_SQL = _SCREEN_CTES + """
SELECT run_accession, mate, record_no, host_fraction FROM screened"""

_STATS_CTES = _SCREEN_CTES + f""",
landed AS ({LANDED_READS_SQL}),
staged AS (
  SELECT run_accession, mate, 'raw' AS stage, seq, qual FROM landed
  UNION ALL SELECT run_accession, mate, 'post_qc', seq, qual FROM filtered
  UNION ALL SELECT f.run_accession, f.mate, 'non_human', f.seq, f.qual
            FROM filtered f JOIN screened s USING (run_accession, mate, record_no)),
stats AS (
  SELECT run_accession, mate, stage, count(*) AS n_reads, min(length(seq))::INT AS min_length,
         max(length(seq))::INT AS max_length,
         sum(length(seq) - length(replace(replace(seq, 'G', ''), 'C', '')))::DOUBLE / nullif(sum(length(seq)), 0)
           AS gc_share,
         sum(CASE WHEN length(qual) > 0 THEN list_sum(list_transform(string_split(qual, ''), lambda c: ascii(c) - 33))
                  ELSE 0 END)::DOUBLE / nullif(sum(length(seq)), 0) AS mean_quality
  FROM staged GROUP BY ALL)"""

READ_STATS_SQL = _STATS_CTES + """
SELECT * FROM stats"""

READ_SURVIVAL_SQL = _STATS_CTES + """,
counts AS (SELECT run_accession, stage, arg_min(n_reads, mate) AS n FROM stats GROUP BY ALL),
wide AS (SELECT run_accession, max(CASE WHEN stage = 'raw' THEN n END) AS raw,
                max(CASE WHEN stage = 'post_qc' THEN n END) AS post, max(CASE WHEN stage = 'non_human' THEN n END) AS nh
         FROM counts GROUP BY 1)
SELECT r.run_accession, coalesce(raw, 0) AS raw_reads, coalesce(post, 0) AS post_qc_reads,
       coalesce(nh, 0) AS non_human_reads,
       coalesce(nh, 0)::DOUBLE / nullif(coalesce(raw, 0), 0) AS frac_non_human_from_raw,
       coalesce(nh, 0)::DOUBLE / nullif(coalesce(post, 0), 0) AS frac_non_human_from_qc
FROM (SELECT DISTINCT run_accession FROM landed) r LEFT JOIN wide USING (run_accession)"""

PROCESSED_READS_SQL = _STATS_CTES + f""",
routes AS ({RUN_ROUTES_SQL}),
counts AS (SELECT run_accession, stage, arg_min(n_reads, mate) AS n FROM stats GROUP BY ALL),
wide AS (SELECT run_accession, max(CASE WHEN stage = 'raw' THEN n END) AS raw,
                max(CASE WHEN stage = 'post_qc' THEN n END) AS post, max(CASE WHEN stage = 'non_human' THEN n END) AS nh
         FROM counts GROUP BY 1),
result AS (
  SELECT r.run_accession, r.route, coalesce(raw, 0) AS raw_reads,
         CASE WHEN r.route <> 'skip' THEN coalesce(post, 0) END AS post_qc_reads,
         CASE WHEN r.route = 'deplete' THEN coalesce(nh, 0) END AS non_human_reads
  FROM routes r LEFT JOIN wide USING (run_accession))
SELECT *, non_human_reads::DOUBLE / nullif(raw_reads, 0) AS frac_non_human_from_raw,
       non_human_reads::DOUBLE / nullif(post_qc_reads, 0) AS frac_non_human_from_qc
FROM result"""

FASTQ_FILE_COUNTS_SQL = _SCREEN_CTES + """,
records AS (
  SELECT run_accession, 'post_qc' AS stage, greatest(mate, 1) AS mate FROM filtered
  UNION ALL
  SELECT f.run_accession, 'non_human', greatest(f.mate, 1) FROM filtered f
  JOIN screened s USING (run_accession, mate, record_no))
SELECT run_accession || '.R' || mate || CASE WHEN stage = 'post_qc' THEN '.fastp' ELSE '.filtered' END || '.fastq.gz'
         AS file_name, run_accession, stage, mate::INT AS mate, count(*) AS n_records
FROM records GROUP BY ALL"""
