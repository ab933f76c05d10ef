"""Feature tables and sample sheets.

Feature tables stay long and sparse from the scan onward:
``(table_id, feature_id, sample_id, value)`` with one row per non-zero
cell, plus the two axes (samples, features) kept as their own tables so
that samples without any cell are not lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amplicore.functions.text import coerce_bool, coerce_number

#: First-column marker of the type-declaration row of a sample sheet.
TYPES_ROW = "#q2:types"

#: Raw sample-sheet columns, kept unchanged.
METADATA_COLUMNS = [
    "table_id", "sample_name", "description", "sample_type", "diet_composition",
    "host_subject_id", "age", "t1d", "collection_date", "antibiotics", "body_mass", "sample_source",
]

#: Value of ``sample_source`` that marks a food (diet source) sample.
SOURCE_KIND = "food"


def read_feature_tables(counts: DataFrame) -> DataFrame:
    """Non-zero cells: exact repeated rows once, repeated cells summed.

    ``dropDuplicates`` and the sum are both keyed by the cell, so the
    planner hash-partitions once on ``(table_id, feature_id, sample_id)``
    and runs both in that exchange; partial aggregation happens map-side.

    Joins with the cells are merge joins: files hold a cell in a few bytes, so
    the planner would take a large table for small and gather it on the driver.
    """
    distinct_rows = counts.select("table_id", "feature_id", "sample_id", "count").distinct()
    cells = distinct_rows.groupBy("table_id", "feature_id", "sample_id").agg(
        F.sum("count").alias("value"))
    return cells.where(F.col("value") != 0).hint("merge")


def read_sample_metadata(sheet: DataFrame) -> DataFrame:
    """Sample rows without the type-declaration row, raw columns plus typed views.

    ``t1d_bool`` and ``antibiotics_bool`` read the yes/no spellings;
    ``age_num`` and ``body_mass_num`` read numbers with comma decimals and
    treat the missing-value phrases as null.
    """
    rows = sheet.where(F.col("sample_name") != TYPES_ROW)
    return rows.select(
        *[F.col(c).cast("string") for c in METADATA_COLUMNS],
        coerce_bool("t1d").alias("t1d_bool"),
        coerce_bool("antibiotics").alias("antibiotics_bool"),
        coerce_number("age").alias("age_num"),
        coerce_number("body_mass").alias("body_mass_num"),
    )


def is_source(sample_source) -> F.Column:
    """True for food samples; null-safe, so unknown sources count as hosts."""
    return F.coalesce(sample_source == F.lit(SOURCE_KIND), F.lit(False))


def source_samples(metadata: DataFrame) -> DataFrame:
    """``(table_id, sample_id)`` of the food samples."""
    return (metadata.where(is_source(F.col("sample_source")))
            .select("table_id", F.col("sample_name").alias("sample_id")).distinct())


def sample_axis(cells: DataFrame, metadata: DataFrame | None = None) -> DataFrame:
    """Every sample of each table: with a cell or a sheet row."""
    axis = cells.select("table_id", "sample_id")
    if metadata is not None:
        axis = axis.unionByName(metadata.select("table_id", F.col("sample_name").alias("sample_id")))
    return axis.distinct()


def feature_axis(cells: DataFrame) -> DataFrame:
    """Every feature of each table with a cell."""
    return cells.select("table_id", "feature_id").distinct()
