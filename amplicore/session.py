"""Session helpers: recommended settings and shared work folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on. AQE coalesces small shuffles and splits
#: skewed join partitions at run time; the session time zone keeps
#: timestamps in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

#: Session setting naming the folder under which jobs write sheets, files and
#: reports, each call into a fresh sub-folder. When it is unset, jobs only
#: return DataFrames.
OUTPUT_DIR_CONF = "amplicore.output.dir"


def local_session(app_name: str = "amplicore", cores: int | str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    return spark.sparkContext.getCheckpointDir()


def output_dir(spark: SparkSession, job: str) -> str | None:
    """A fresh folder ``<amplicore.output.dir>/<job>-<id>`` for one call, or None.

    Every call writes into a folder of its own, so no earlier output is ever
    overwritten or removed.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    return unique_subdir(base, job) if base else None


def unique_subdir(base: str, prefix: str) -> str:
    """A fresh sub-folder name under ``base`` for one run's staging output."""
    return os.path.join(base, f"{prefix}-{uuid.uuid4().hex[:12]}")


def work_folder(spark: SparkSession, prefix: str) -> str | None:
    """A fresh folder under the session's checkpoint folder, or None when unset."""
    root = checkpoint_dir(spark)
    return unique_subdir(root, prefix) if root else None


def materialize(df: DataFrame, folder: str | None, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``folder`` and read it back, cutting the lineage.

    A result reused by several branches of a plan is computed once; a lost
    executor re-reads the files instead of recomputing upstream stages.
    Without a folder the rows are cached instead.
    """
    if folder:
        path = os.path.join(folder, name)
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)
    return df.cache()


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the ``Path`` class, for listing and renames."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm.org.apache.hadoop.fs.Path


def file_states(tables: list[DataFrame]) -> list[tuple[str, int, int]]:
    """Path, size and time of change of every file that the tables read."""
    states = []
    for path in sorted({p for t in tables for p in t.inputFiles()}):
        fs, Path = hadoop_fs(tables[0].sparkSession, path)
        status = fs.getFileStatus(Path(path))
        states.append((path, status.getLen(), status.getModificationTime()))
    return states


def complete_attempts(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Sub-folders of ``folder`` named ``prefix*`` whose write finished (``_SUCCESS``), sorted."""
    fs, Path = hadoop_fs(spark, folder)
    root = Path(folder)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and fs.exists(Path(status.getPath(), "_SUCCESS")):
            found.append(status.getPath().toString())
    return sorted(found)


def write_attempt(df: DataFrame, folder: str, prefix: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` to a new attempt folder ``<folder>/<prefix><id>`` and return its path.

    A stopped write leaves a folder without ``_SUCCESS``, which readers skip;
    nothing is overwritten or removed.
    """
    path = os.path.join(folder, f"{prefix}{uuid.uuid4().hex[:12]}")
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(path)
    return path
