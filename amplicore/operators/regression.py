"""Multinomial regression of feature counts on any sample factors and numbers.

In a sample with covariates ``x`` the expected share of feature ``f`` is
proportional to ``exp(a_f + b_f . x)``. The counts enter the fit only through
sums: per feature its total and its covariate-weighted totals, and per
distinct set of covariates the total of its samples. Cells are therefore read
once, and the fit itself works on features alone.

Each round solves every feature by itself against the samples' current sizes,
then makes the sizes fit the features' sum. Both steps lower the same convex
function, so rounds lead to its only minimum. Features are dealt over tasks in
chunks; what tasks share is one number per distinct set of covariates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from amplicore.session import materialize, work_folder

INTERCEPT = "Intercept"
#: Features that a task solves together.
CHUNK_FEATURES = 4096
#: A text column with more levels than this is taken for an id and refused as a factor.
MAX_LEVELS = 200
#: Rounds end once no coefficient moved by more than this.
TOLERANCE = 1e-6
MAX_ROUNDS = 500


def design_terms(samples: DataFrame, formula: str) -> dict[str, Column]:
    """Terms of ``formula``, column names joined by ``+``, and the value of each in a sample.

    A number is a term as it is. Booleans have the levels ``no`` and ``yes``,
    texts those found in ``samples``; every level but the first in byte order
    is a term ``name[T.level]`` that is 1 in its samples.
    """
    terms = {}
    for name in (part.strip() for part in formula.split("+")):
        kind = samples.schema[name].dataType
        if isinstance(kind, NumericType):
            terms[name] = F.col(name).cast("double")
            continue
        level = F.when(F.col(name), "yes").when(~F.col(name), "no") if isinstance(kind, BooleanType) else F.col(name)
        levels = ["no", "yes"] if isinstance(kind, BooleanType) else [
            r[0] for r in samples.where(F.col(name).isNotNull()).select(name).distinct().limit(MAX_LEVELS + 1).collect()]
        if len(levels) > MAX_LEVELS:
            raise ValueError(f"{name} has more than {MAX_LEVELS} levels")
        terms |= {f"{name}[T.{v}]": (level == v).cast("double") for v in sorted(levels, key=str.encode)[1:]}
    return terms


# ------------------------------------------------------------ one round

def solve_features(sums: np.ndarray, params: np.ndarray, x: np.ndarray, size: np.ndarray, penalty: float) -> np.ndarray:
    """Best intercept and coefficients of each feature, given the log ``size`` of every set of covariates.

    ``sums`` and ``params`` have one row per feature, ``x`` one per set, all
    with a leading column for the intercept. Newton's steps, halved for
    features that they would make worse.
    """
    ridge = np.full(x.shape[1], penalty)
    ridge[0] = 0

    def loss(p: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return np.exp(p @ x.T + size).sum(1) - (p * sums).sum(1) + (ridge * p * p).sum(1) / 2

    now = loss(params)
    for _ in range(100):
        expected = np.exp(params @ x.T + size)
        slope = expected @ x - sums + ridge * params
        curve = np.einsum("fg,gi,gj->fij", expected, x, x, optimize=True) + np.diag(ridge + 1e-12)
        step = np.linalg.solve(curve, slope[:, :, None])[:, :, 0]
        scale = np.ones(len(params))
        for _ in range(60):
            after = loss(params - scale[:, None] * step)
            worse = ~(after <= now + 1e-12 * np.abs(now))
            if not worse.any():
                break
            scale[worse] /= 2
        scale[worse] = 0
        params, now = params - scale[:, None] * step, np.where(worse, now, after)
        if np.abs(scale[:, None] * step).max(initial=0) < TOLERANCE / 10:
            break
    return params


def _round(batches: Iterator[pa.RecordBatch], n_terms: int, penalty: float) -> Iterator[pa.RecordBatch]:
    """Solve the features of every chunk and add up what they expect in each set of covariates."""
    for batch in batches:
        for row in batch.to_pylist():
            x = np.array(row["x"]).reshape(-1, n_terms + 1)
            sums, params = np.array(row["sums"]).reshape(-1, n_terms + 1), np.array(row["params"]).reshape(-1, n_terms + 1)
            params = params - np.array(row["centre"])
            lot = max(1, 2_000_000 // len(x))  # features at a time, so that memory doesn't grow with the samples
            solved = np.concatenate([solve_features(sums[i:i + lot], params[i:i + lot], x, np.array(row["size"]), penalty) for i in range(0, len(sums), lot)])
            expected = sum(np.exp(solved[i:i + lot] @ x.T).sum(0) for i in range(0, len(sums), lot))
            yield pa.RecordBatch.from_pylist([{
                "table_id": row["table_id"], "chunk": row["chunk"], "features": row["features"], "sums": row["sums"], "params": solved.ravel().tolist(),
                "expected": expected.tolist(), "total": solved.sum(0).tolist(), "moved": float(np.abs(solved - params).max())}])


_STATE = ("table_id string, chunk long, features array<string>, sums array<double>, params array<double>, expected array<double>, total array<double>, moved double")


# ------------------------------------------------------------ the fit

class MultinomialFit:
    """Coefficients of one regression per table, and how well they fit.

    ``cells(table_id, sample_id, feature_id, value)`` are the counts, of which
    positive ones matter; ``samples(table_id, sample_id, ...)`` hold the columns
    of ``formula``. Samples with a null in one of these are left out, repeated
    ones count once. The coefficients minimise minus the sum over cells of
    ``value * ln(share)`` plus half of ``penalty`` times the sum of all squared
    coefficients but the intercepts; over a table's features, each term's sum
    to 0. Without penalty, a feature that is missing at one level has no finite
    coefficient, so the caller must leave such features out.
    """

    def __init__(self, cells: DataFrame, samples: DataFrame, formula: str, penalty: float = 1.0):
        self.spark, self.terms = cells.sparkSession, design_terms(samples, formula)
        folder, n = work_folder(self.spark, "regression"), len(self.terms)
        x = F.array(F.lit(1.0), *self.terms.values())
        known = samples.select("table_id", "sample_id", x.alias("x")).where(~F.exists("x", F.isnull)).distinct()
        found = materialize(cells.where("value > 0").join(known, ["table_id", "sample_id"]), folder, "cells")
        weighted = F.array(*[F.sum(F.col("value") * F.col("x")[i]) for i in range(n + 1)])
        per_feature = materialize(found.groupBy("table_id", "feature_id").agg(weighted.alias("sums")), folder, "features")
        n_features = per_feature.groupBy("table_id").agg(F.count(F.lit(1)).alias("n_features"))
        chunk = F.pmod(F.xxhash64("feature_id"), F.ceil(F.col("n_features") / CHUNK_FEATURES))
        rows = F.collect_list(F.struct("feature_id", "sums"))
        state = per_feature.join(n_features, "table_id").groupBy("table_id", chunk.alias("chunk")).agg(rows.alias("r")).select(
            "table_id", "chunk", F.col("r.feature_id").alias("features"), F.flatten("r.sums").alias("sums"))
        #: One row per table and distinct set of covariates: ``place`` in the table's list, ``x`` and ``n``, the counts of its samples.
        self.sets = materialize(self._numbered(found.groupBy("table_id", "x").agg(F.sum("value").alias("n"))), folder, "sets")
        zeros = F.array_repeat(F.lit(0.0), n + 1)
        sets = self.sets.join(n_features, "table_id").withColumn("size", F.log(F.col("n") / F.col("n_features")))
        state = state.withColumn("params", F.flatten(F.transform("features", lambda _: zeros)))
        step = lambda batches: _round(batches, n, penalty)
        for number in range(MAX_ROUNDS):
            design = self._gathered(sets).withColumn("centre", zeros) if not number else self._gathered(sets).join(centre, "table_id")
            state = materialize(state.select("table_id", "chunk", "features", "sums", "params").join(design, "table_id").mapInArrow(step, _STATE), folder, f"round-{number}")
            total = [F.sum(F.col("total")[i]) for i in range(n + 1)]
            centre = state.groupBy("table_id").agg(F.sum(F.size("features")).alias("k"), *[t.alias(f"t{i}") for i, t in enumerate(total)]).select(
                "table_id", F.array(*[F.col(f"t{i}") / F.col("k") for i in range(n + 1)]).alias("centre"))
            sets = self._resized(state, centre)
            if (state.agg(F.max("moved")).first()[0] or 0.0) <= TOLERANCE:
                break
        else:
            raise ArithmeticError(f"the regression still moves after {MAX_ROUNDS} rounds")
        self._state, self._centre, self._features, self._last = state, centre, per_feature, materialize(sets, folder, "sizes")

    @staticmethod
    def _numbered(sets: DataFrame) -> DataFrame:
        """Number the sets of each table; there is one row per table here, with one entry per distinct set."""
        return sets.groupBy("table_id").agg(F.array_sort(F.collect_list(F.struct("x", "n"))).alias("s")).select("table_id", F.posexplode("s").alias("place", "s")).select(
            "table_id", "place", "s.x", "s.n")

    @staticmethod
    def _gathered(sets: DataFrame) -> DataFrame:
        """The sets of each table as flat arrays."""
        return sets.groupBy("table_id").agg(F.array_sort(F.collect_list(F.struct("place", "x", "size"))).alias("s")).select(
            "table_id", F.flatten("s.x").alias("x"), F.col("s.size").alias("size"))

    def _resized(self, state: DataFrame, centre: DataFrame) -> DataFrame:
        """Make the expected counts of every set add up to its own, with all coefficients centred."""
        expected = state.select("table_id", F.posexplode("expected").alias("place", "e")).groupBy("table_id", "place").agg(F.sum("e").alias("e"))
        shift = F.aggregate(F.zip_with("x", "centre", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
        return self.sets.join(expected, ["table_id", "place"]).join(centre, "table_id").select(
            "table_id", "place", "x", "n", (F.log("n") - F.log("e") + shift).alias("size"))

    def coefficients(self) -> DataFrame:
        """``(table_id, feature_id, term, coef)`` of every feature and term."""
        n, names = len(self.terms) + 1, F.array(*[F.lit(t) for t in (INTERCEPT, *self.terms)])
        rows = self._state.join(self._centre, "table_id").select("table_id", "params", "centre", F.posexplode("features").alias("at", "feature_id"))
        own = F.zip_with(F.slice("params", F.col("at") * n + 1, n), "centre", lambda a, b: a - b)
        return rows.select("table_id", "feature_id", F.inline(F.arrays_zip(names.alias("term"), own.alias("coef"))))

    def quality(self) -> DataFrame:
        """Per table the log-likelihood of the fit and of the null model, equal shares in all samples, and ``r2``, the part explained.

        ``r2`` is 1 minus the ratio of the two, each measured from 0.
        """
        by = self.coefficients().groupBy("table_id", "feature_id").agg(F.map_from_entries(F.collect_list(F.struct("term", "coef"))).alias("c"))
        score = sum((F.col("sums")[i] * F.col("c")[t] for i, t in enumerate((INTERCEPT, *self.terms))), F.lit(0.0))
        all_counts = self.sets.groupBy("table_id").agg(F.sum("n").alias("total"), F.sum(F.col("n") * F.log("n")).alias("n_log_n"))
        sizes = self._last.groupBy("table_id").agg(F.sum(F.col("n") * F.col("size")).alias("n_size"))
        own = self._features.join(by, ["table_id", "feature_id"]).groupBy("table_id").agg(
            F.sum(score).alias("score"), F.sum(F.col("sums")[0] * F.log(F.col("sums")[0])).alias("null"))
        found = own.join(all_counts, "table_id").join(sizes, "table_id").select(
            "table_id", (F.col("score") + F.col("n_size") - F.col("n_log_n")).alias("log_likelihood"),
            (F.col("null") - F.col("total") * F.log("total")).alias("null_log_likelihood"))
        return found.withColumn("r2", F.when(F.col("null_log_likelihood") != 0, 1 - F.col("log_likelihood") / F.col("null_log_likelihood")))


# ------------------------------------------------------------ axes

def principal_axes(diffs: DataFrame, n_axes: int = 2) -> DataFrame:
    """Scores of each table's features on the leading axes of their coefficients, over all terms.

    ``diffs(table_id, feature_id, term, coef)`` is a matrix of features and
    terms per table, each term centred. The axes come from the terms' products
    summed over the features, a matrix as small as the number of terms, so
    features stay distributed. Columns: ``pc1``, ``pc2`` and so on, each axis
    signed so that its largest score is positive, and ``explained_1`` and so on,
    its share of the squared singular values. Axes beyond the number of terms
    have scores of 0.
    """
    centred = diffs.join(diffs.groupBy("table_id", "term").agg(F.avg("coef").alias("mean")), ["table_id", "term"]).select(
        "table_id", "feature_id", "term", (F.col("coef") - F.col("mean")).alias("v"))
    rows = centred.groupBy("table_id", "feature_id").agg(F.array_sort(F.collect_list(F.struct("term", "v"))).alias("r"))
    pairs = rows.select("table_id", F.explode("r").alias("a"), "r").select("table_id", "a", F.explode("r").alias("b"))
    gram = pairs.groupBy("table_id", F.col("a.term").alias("a"), F.col("b.term").alias("b")).agg(F.sum(F.col("a.v") * F.col("b.v")).alias("g"))

    def axes(table: pa.Table) -> pa.Table:
        terms = sorted(set(table["a"].to_pylist()), key=str.encode)
        place, g = {t: i for i, t in enumerate(terms)}, np.zeros((len(terms), len(terms)))
        for a, b, value in zip(*(table[c].to_pylist() for c in "abg")):
            g[place[a], place[b]] = value
        values, vectors = np.linalg.eigh(g)
        values, vectors = np.maximum(values[::-1], 0), vectors[:, ::-1]
        shares = [float(values[i] / values.sum()) if i < len(values) and values.sum() > 0 else None for i in range(n_axes)]
        return pa.table({"table_id": pa.array([table["table_id"][0].as_py()] * len(terms), pa.string()), "term": pa.array(terms, pa.string()),
                         "weights": pa.array([[float(v) for v in (*row, *[0.0] * n_axes)][:n_axes] for row in vectors], pa.list_(pa.float64())),
                         "explained": pa.array([shares] * len(terms), pa.list_(pa.float64()))})

    weights = gram.groupBy("table_id").applyInArrow(axes, "table_id string, term string, weights array<double>, explained array<double>")
    scored = centred.join(weights, ["table_id", "term"]).groupBy("table_id", "feature_id").agg(
        F.first("explained").alias("explained"), *[F.sum(F.col("v") * F.col("weights")[i]).alias(f"s{i}") for i in range(n_axes)])
    signs = scored.groupBy("table_id").agg(*[F.max_by(F.signum(f"s{i}"), F.struct(F.round(F.abs(f"s{i}"), 9), "feature_id")).alias(f"g{i}") for i in range(n_axes)])
    signed = [(F.col(f"s{i}") * F.when(F.col(f"g{i}") < 0, -1.0).otherwise(1.0)).alias(f"pc{i + 1}") for i in range(n_axes)]
    return scored.join(signs, "table_id").select("table_id", "feature_id", *signed, *[F.col("explained")[i].alias(f"explained_{i + 1}") for i in range(n_axes)])
