"""Operators on long feature tables and sample sheets.

Cells are ``(table_id, feature_id, sample_id, value)``. Every operator is
keyed by ``table_id`` as well, so many tables are processed in one job.
Sets of samples or features are applied with semi and anti joins rather
than collected lists, so their size never limits the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amplicore.operators.ordinals import ordinal_by_range, ordinal_within
from amplicore.sources.features import feature_axis, is_source, sample_axis, source_samples


def presence_absence(cells: DataFrame) -> DataFrame:
    """Cells binarised: every non-zero cell becomes 1.0."""
    return cells.where(F.col("value") != 0).withColumn("value", F.lit(1.0))


def subset_samples(cells: DataFrame, samples: DataFrame, negate: bool) -> DataFrame:
    """Keep (``negate=False``) or remove (``negate=True``) the given samples.

    ``samples`` holds ``(table_id, sample_id)``.
    """
    how = "left_anti" if negate else "left_semi"
    return cells.join(samples.select("table_id", "sample_id"), ["table_id", "sample_id"], how)


def traced_features(cells: DataFrame, sources: DataFrame) -> DataFrame:
    """``(table_id, feature_id)`` non-zero in at least one source sample.

    ``cells`` hold non-zero values only, so the same cell plan feeds both
    branches of a trace and its aggregate exchange is reused.
    """
    return (subset_samples(cells, sources, negate=False)
            .select("table_id", "feature_id").distinct())


def trace_diet_features(cells: DataFrame, metadata: DataFrame) -> DataFrame:
    """Cells of non-source samples, limited to features seen in a source sample."""
    sources = source_samples(metadata)
    hosts = subset_samples(cells, sources, negate=True).hint("merge")
    return hosts.join(traced_features(cells, sources), ["table_id", "feature_id"], "left_semi").hint("merge")


def host_sample_axis(cells: DataFrame, metadata: DataFrame) -> DataFrame:
    """Non-source samples of each table, including those without cells."""
    return sample_axis(cells, metadata).join(source_samples(metadata), ["table_id", "sample_id"],
                                             "left_anti")


def label_matrix(traced: DataFrame, metadata: DataFrame, field: str = "diet_composition",
                 presence: bool = False) -> DataFrame:
    """Traced cells with one metadata field as ``label`` (null without a sheet row)."""
    labels = metadata.select("table_id", F.col("sample_name").alias("sample_id"),
                             F.col(field).alias("label"))
    out = traced.join(labels, ["table_id", "sample_id"], "left")
    if presence:
        out = out.withColumn("value", F.lit(1.0))
    return out.select("table_id", "sample_id", "label", "feature_id", "value")


def feature_matrix(cells: DataFrame, metadata: DataFrame) -> DataFrame:
    """Zero-filled samples x features per table, for bounded exports.

    The result has one row per sample and feature of a table by definition,
    so it is meant for tables whose axes are bounded; the axes are joined
    on ``table_id`` (an equi-join, never a cross product across tables) and
    the cells are attached with a left join.
    """
    samples = sample_axis(cells, metadata)
    features = feature_axis(cells)
    grid = samples.join(features, "table_id")
    return (grid.join(cells, ["table_id", "sample_id", "feature_id"], "left")
            .select("table_id", "sample_id", "feature_id",
                    F.coalesce(F.col("value"), F.lit(0.0)).alias("value")))


def filter_min_counts(cells: DataFrame, min_sample: float, min_feature: int) -> DataFrame:
    """Drop samples whose total is below ``min_sample``, then features found
    in fewer than ``min_feature`` of the remaining samples."""
    totals = cells.groupBy("table_id", "sample_id").agg(F.sum("value").alias("total"))
    kept = cells.join(totals.where(F.col("total") >= min_sample).select("table_id", "sample_id"),
                      ["table_id", "sample_id"], "left_semi")
    seen = (kept.groupBy("table_id", "feature_id").agg(F.count_distinct("sample_id").alias("n"))
            .where(F.col("n") >= min_feature).select("table_id", "feature_id"))
    return kept.join(seen, ["table_id", "feature_id"], "left_semi")


def group_counts(metadata: DataFrame, by: str, column: str) -> DataFrame:
    """Non-null ``column`` values per table and non-null ``by`` category."""
    return (metadata.where(F.col(by).isNotNull())
            .groupBy("table_id", by).agg(F.count(column).alias("n")))


def filter_metadata(metadata: DataFrame, field: str, contains: str | None = None,
                    values: list[str] | None = None) -> DataFrame:
    """Rows whose ``field`` matches a case-sensitive regex, is in ``values``,
    or, with neither, is non-null. Null never matches."""
    c = F.col(field)
    if contains is not None:
        cond = c.rlike(contains)
    elif values is not None:
        cond = c.isin(values)
    else:
        cond = c.isNotNull()
    return metadata.where(F.coalesce(cond, F.lit(False)))


def find_fields(attrs: DataFrame, pattern: str) -> DataFrame:
    """Attribute fields whose name matches ``pattern``, with distinct samples carrying each."""
    return (attrs.where(F.col("field").rlike(pattern))
            .groupBy("field").agg(F.count_distinct("accession").alias("n_samples")))


def rekey_samples(cells: DataFrame, width: int = 6) -> DataFrame:
    """Short sample ids: the first ``width`` characters after the first '.'.

    On a collision within a table only the byte-wise smallest original id
    keeps its cells; the others are dropped, never summed.
    """
    rest = F.when(F.instr("sample_id", ".") > 0,
                  F.expr("substr(sample_id, instr(sample_id, '.') + 1)")).otherwise(F.col("sample_id"))
    ids = cells.select("table_id", "sample_id").distinct().withColumn(
        "new_id", F.substring(rest, 1, width))
    winners = ids.groupBy("table_id", "new_id").agg(F.min("sample_id").alias("sample_id"))
    return (cells.join(winners, ["table_id", "sample_id"])
            .select("table_id", "sample_id", "new_id", "feature_id", "value"))


def union_metadata(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; a column missing from a frame is null there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def sequence_catalogue(cells: DataFrame) -> DataFrame:
    """One record per distinct sequence across tables, ids equal to sequences.

    ``first_table`` is the smallest table holding it; ``ordinal`` is its
    1-based rank by ``(first_table, seq_id)``, computed without gathering
    all sequences in one task (see :func:`ordinal_by_range`).
    """
    seqs = (cells.select("table_id", "feature_id").distinct()
            .groupBy(F.col("feature_id").alias("seq_id")).agg(F.min("table_id").alias("first_table")))
    ranked = ordinal_by_range(seqs, [], ["first_table", "seq_id"], "ordinal")
    return ranked.select("seq_id", F.col("seq_id").alias("seq"), "first_table",
                         (F.col("ordinal") + 1).alias("ordinal"))


def fasta_lines(catalogue: DataFrame) -> DataFrame:
    """``(ordinal, line)`` pairs: a '>' id line then the sequence line."""
    return catalogue.select("ordinal", F.concat(F.lit(">"), F.col("seq_id"), F.lit("\n"), F.col("seq"))
                            .alias("line"))


def feature_index(features: DataFrame) -> DataFrame:
    """``(table_id, feature_id, idx)``: features numbered from 0 in byte order per table."""
    distinct = features.select("table_id", "feature_id").distinct()
    return ordinal_by_range(distinct, ["table_id"], ["feature_id"], "idx").withColumn(
        "idx", F.col("idx").cast("int"))


def align_experiment(traced: DataFrame, metadata: DataFrame, features: DataFrame,
                     field: str = "diet_composition") -> DataFrame:
    """Labelled sparse count vectors of host samples over each table's traced features.

    ``features`` holds every traced ``(table_id, feature_id)``, including
    features with no host cell. ``size`` is the table's index length;
    ``indices`` ascend; ``values`` are raw counts. Labelled host samples
    without cells get empty vectors.
    """
    index = feature_index(features)
    sizes = index.groupBy("table_id").agg(F.count(F.lit(1)).cast("int").alias("size"))
    labelled = (metadata.where(~is_source(F.col("sample_source")) & F.col(field).isNotNull())
                .select("table_id", F.col("sample_name").alias("sample_id"), F.col(field).alias("label"))
                .distinct())
    entries = (traced.join(index, ["table_id", "feature_id"])
               .groupBy("table_id", "sample_id")
               .agg(F.array_sort(F.collect_list(F.struct("idx", "value"))).alias("e")))
    out = (labelled.join(sizes, "table_id", "left").withColumn("size", F.coalesce("size", F.lit(0)))
           .join(entries, ["table_id", "sample_id"], "left")
           .withColumn("e", F.coalesce("e", F.array().cast("array<struct<idx:int,value:double>>"))))
    return out.select("table_id", "sample_id", "label", "size",
                      F.transform("e", lambda x: x["idx"]).alias("indices"),
                      F.transform("e", lambda x: x["value"]).alias("values"))


def stratified_folds(samples: DataFrame, k: int, repeats: int, seed: int) -> DataFrame:
    """Class-balanced fold per sample and repeat; ``cv = repeat * k + fold``.

    Within each table, label and repeat samples are ordered by a seeded
    hash of the sample id and dealt round-robin into ``k`` folds, so fold
    sizes differ by at most one and the result does not depend on
    partitioning. The ordinal is computed per hash range with offsets, so
    a label holding most samples is still numbered by many tasks.
    """
    rep = samples.select("table_id", "sample_id", "label",
                         F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("repeat"))
    hashed = rep.withColumn("__h", F.xxhash64(F.lit(seed), F.col("repeat"), F.col("sample_id")))
    # exact ordinal by (hash, sample_id) without numbering a whole label in one task
    ordered = ordinal_within(hashed, ["table_id", "label", "repeat"], "__h", ["sample_id"], "__n",
                             range_width=1 << 48)
    fold = (F.col("__n") % k).cast("int")
    return (ordered.withColumn("fold", fold)
            .select("table_id", "sample_id", F.col("repeat").cast("int"), "fold",
                    (F.col("repeat") * k + F.col("fold")).cast("int").alias("cv")))
