"""Exact ordinals within groups that stay balanced when one group is huge.

``row_number()`` over ``partitionBy(key)`` puts a whole group into one task.
When one study or table holds a large share of all rows that task becomes
the job's tail. The functions here split each group into sub-ranges of its
order (numeric ranges, or ranges sampled from the data), count rows per sub-range
(a small aggregate), turn the counts into offsets with a window over the
counts only, and number rows within each sub-range. The result equals
``row_number() - 1`` over the whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from amplicore.session import materialize, work_folder


def _ordinal_by_bucket(df: DataFrame, keys: list[str], bucket: Column, order: list[Column | str],
                       out: str) -> DataFrame:
    """Number rows by ``order`` within ``keys`` where ``bucket`` is monotone in ``order``."""
    b = "__bucket"
    with_bucket = df.withColumn(b, bucket)
    counts = with_bucket.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("__n"))
    frame = Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    if keys:
        frame = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, b, F.coalesce(F.sum("__n").over(frame), F.lit(0)).alias("__offset"))
    numbered = with_bucket.withColumn(
        "__local", F.row_number().over(Window.partitionBy(*keys, b).orderBy(*order)) - 1)
    return (numbered.join(offsets, on=[*keys, b], how="inner")
            .withColumn(out, (F.col("__offset") + F.col("__local")).cast("long"))
            .drop(b, "__local", "__offset"))


def ordinal_within(df: DataFrame, keys: list[str], order: str, tiebreak: list[str], out: str,
                   range_width: int = 65536) -> DataFrame:
    """Add ``out``: 0-based position of each row in its ``keys`` group.

    Rows are ordered by the numeric column ``order`` and then ``tiebreak``.
    ``range_width`` is the span of ``order`` values numbered in one task.
    """
    out_df = _ordinal_by_bucket(df, keys, F.floor(F.col(order) / F.lit(range_width)),
                                [order, *tiebreak], out)
    return out_df.withColumn(out, F.col(out).cast("int"))


def _placed_by_range(df: DataFrame, by: list[str]) -> DataFrame:
    """Rows sorted over all tasks by ``by``: ``__part`` numbers the tasks and ``__row`` the rows.

    Spark samples the rows for range bounds, so every task sorts a similar
    share of them, however large a group is and whatever its values have in
    common. The sorted rows are written to the shared checkpoint folder, as a
    second sample could give other bounds. Nulls sort first; rows that are equal
    in ``by`` stand in any order, and may be spread over tasks.
    """
    by = [*by, "__tie"]
    placed = df.withColumn("__tie", F.monotonically_increasing_id()).repartitionByRange(*by).sortWithinPartitions(*by).drop("__tie")
    placed = placed.withColumn("__row", F.monotonically_increasing_id())
    return materialize(placed, work_folder(df.sparkSession, "ordinals"), "rows").withColumn("__part", F.shiftright("__row", 33))


def _with_part_values(placed: DataFrame, values: DataFrame, keys: list[str]) -> DataFrame:
    """Join ``values(*keys, __part, ...)`` to the rows, null keys included."""
    other = values.withColumnsRenamed({k: f"__key_{k}" for k in [*keys, "__part"]})
    same = F.col("__part") == F.col("__key___part")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"__key_{k}"))
    return placed.join(other, same)


def ordinal_by_range(df: DataFrame, keys: list[str], order: list[str], out: str) -> DataFrame:
    """Add ``out``: 0-based position of each row in its ``keys`` group, ordered by ``order``.

    Each task's rows are numbered as they lie, and the counts per group and
    task give the offsets.
    """
    placed = _placed_by_range(df, [*keys, *order])
    counts = placed.groupBy(*keys, "__part").agg(F.count(F.lit(1)).alias("__n"), F.min("__row").alias("__first"))
    before = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select(*keys, "__part", (F.coalesce(F.sum("__n").over(before), F.lit(0)) - F.col("__first")).alias("__shift"))
    return _with_part_values(placed, shifts, keys).select(*df.columns, (F.col("__row") + F.col("__shift")).alias(out))


def running_sums(df: DataFrame, keys: list[str], order: list[str], sums: dict[str, str]) -> DataFrame:
    """Add, for each ``out: column`` of ``sums``, the column's sum over the rows of the same group up to each row.

    Each task adds up its own stretch of a group, and the totals per group and
    task are added to the later ones.
    """
    placed = _placed_by_range(df, [*keys, *order])
    totals = placed.groupBy(*keys, "__part").agg(*[F.sum(c).alias(f"__sum_{out}") for out, c in sums.items()])
    before = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select(*keys, "__part", *[F.coalesce(F.sum(f"__sum_{out}").over(before), F.lit(0)).alias(f"__before_{out}") for out in sums])
    own = Window.partitionBy(*keys, "__part").orderBy("__row").rowsBetween(Window.unboundedPreceding, 0)
    return _with_part_values(placed, earlier, keys).select(*df.columns, *[(F.sum(c).over(own) + F.col(f"__before_{out}")).alias(out) for out, c in sums.items()])


def stable_hash(*cols: Column | str) -> Column:
    """A 64-bit hash that does not depend on partitioning, for seeded orders."""
    return F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols])
