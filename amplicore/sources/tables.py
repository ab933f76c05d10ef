"""Access to the input tables stored as Parquet, one folder per data set."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    Column pruning and filter pushdown reach the Parquet scan through the
    optimizer, so callers select only what they need.
    """
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
