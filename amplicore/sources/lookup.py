"""The sample-type lookup: sample type -> simple type and three ontology levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amplicore.sources.files import read_delimited

LOOKUP_COLUMNS = ["sample_type", "simple_sample_type", "empo_1", "empo_2", "empo_3"]


def _drop_trailing_cr(c: str):
    return F.regexp_replace(F.col(c), "\r$", "")


def load_type_lookup(lookup: DataFrame) -> DataFrame:
    """One row per exact sample type; the greatest ``line_no`` wins, whole.

    A stray carriage return at the end of a value is removed; nothing else
    is trimmed. The winner is chosen with ``max_by`` over a struct, a partial
    aggregate, rather than a window over every line.
    """
    cleaned = lookup.select("line_no", *[_drop_trailing_cr(c).alias(c) for c in LOOKUP_COLUMNS])
    best = cleaned.groupBy("sample_type").agg(
        F.max_by(F.struct(*LOOKUP_COLUMNS[1:]), "line_no").alias("v"))
    return best.select("sample_type", *[F.col(f"v.{c}").alias(c) for c in LOOKUP_COLUMNS[1:]])


def read_type_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The lookup table of a file: tab-separated, or comma-separated if tabs give no ``sample_type``."""
    tabs = read_delimited(spark, path, LOOKUP_COLUMNS)
    return tabs if not tabs.where("sample_type IS NOT NULL").isEmpty() else read_delimited(spark, path, LOOKUP_COLUMNS, ",")
