"""Regression of counts on several factors: against its own definition, the closed form and a plain decomposition."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from amplicore.operators import regression

SAMPLES = "table_id string, sample_id string, ill boolean, diet string, age double"


def made_up(seed=3, n=24, features=9):
    """Made-up counts of two tables whose features follow illness and age."""
    rng = np.random.default_rng(seed)
    samples = [(t, f"s{i:02d}", bool(i % 2), ["beef", "horse", "oats"][i % 3], float(20 + 3 * i)) for t in ("A", "B") for i in range(n)]
    cells = []
    for t, s, ill, diet, age in samples:
        share = np.exp(np.arange(features) * (0.2 + 0.3 * ill - 0.01 * age) + (diet == "oats"))
        counts = rng.multinomial(400, share / share.sum())
        cells += [(t, s, f"f{j}", float(c)) for j, c in enumerate(counts)]
    return samples, cells


def slopes(samples, cells, coefs, table, covariates, penalty):
    """Derivative of the minimised function by every coefficient, computed from all cells."""
    features = sorted({c[2] for c in cells})
    terms = list(dict.fromkeys(t for _, _, t in coefs))
    b = np.array([[coefs[table, f, t] for t in terms] for f in features])
    out = penalty * b
    out[:, terms.index("Intercept")] = 0
    for t, s, *rest in samples:
        if t != table or None in rest:
            continue
        x = np.array([covariates(t, *rest) for t in terms])
        y = np.array([next((max(v, 0) for tt, ss, f, v in cells if (tt, ss, f) == (table, s, g)), 0.0) for g in features])
        share = np.exp(b @ x)
        out += np.outer(y.sum() * share / share.sum() - y, x)
    return out


def test_several_factors_and_a_number_reach_the_minimum(spark):
    samples, cells = made_up()
    samples += [samples[0], ("A", "s97", True, "beef", None), ("A", "s98", None, "beef", 3.0), ("A", "s99", True, None, 3.0)]
    cells += [*(("A", s, "f0", 1e6) for s in ("s97", "s98", "s99")), ("A", "unknown", "f1", 5.0)]
    fit = regression.MultinomialFit(spark.createDataFrame(cells, "table_id string, sample_id string, feature_id string, value double"),
                                    spark.createDataFrame(samples, SAMPLES), "ill + diet + age")
    coefs = {(r.table_id, r.feature_id, r.term): r.coef for r in fit.coefficients().collect()}
    assert {t for _, _, t in coefs} == {"Intercept", "ill[T.yes]", "diet[T.horse]", "diet[T.oats]", "age"} and len(coefs) == 2 * 9 * 5
    values = {"Intercept": lambda *_: 1.0, "ill[T.yes]": lambda i, d, a: float(i), "diet[T.horse]": lambda i, d, a: float(d == "horse"),
              "diet[T.oats]": lambda i, d, a: float(d == "oats"), "age": lambda i, d, a: a}
    for table in "AB":
        left = slopes(samples[:-4], [c for c in cells if c[1] not in ("s97", "s98", "s99", "unknown")], coefs, table, lambda t, *rest: values[t](*rest), 1.0)
        assert np.abs(left).max() < 0.05  # of slopes in the thousands away from the minimum
        for term in values:
            assert abs(sum(v for (t, _, k), v in coefs.items() if (t, k) == (table, term))) < 1e-6
    for r in fit.quality().collect():
        assert r.null_log_likelihood < r.log_likelihood < 0 and 0 < r.r2 < 1


def test_equal_covariates_get_no_coefficient_and_no_rows_no_fit(spark):
    cells = spark.createDataFrame([("T", "a", "f", 3.0), ("T", "a", "g", 1.0), ("T", "b", "g", 2.0)], "table_id string, sample_id string, feature_id string, value double")
    samples = spark.createDataFrame([("T", "a", True, "x", 5.0), ("T", "b", True, "x", 5.0)], SAMPLES)
    coefs = {(r.feature_id, r.term): r.coef for r in regression.MultinomialFit(cells, samples, "ill + age").coefficients().collect()}
    assert coefs["f", "age"] == pytest.approx(0, abs=1e-6) == coefs["g", "ill[T.yes]"] and coefs["f", "Intercept"] == pytest.approx(0, abs=1e-6)
    assert regression.MultinomialFit(cells, samples.limit(0), "ill + age").coefficients().count() == 0


def test_axes_over_any_number_of_terms(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(12, 4)) * [3, 1, 2, 0.5]
    diffs = spark.createDataFrame([("T", f"f{i:02d}", f"t{j}", float(v)) for i, row in enumerate(matrix) for j, v in enumerate(row)],
                                  "table_id string, feature_id string, term string, coef double")
    left, values, _ = np.linalg.svd(matrix - matrix.mean(0), full_matrices=False)
    want = left * values
    want *= np.sign(want[np.abs(want).argmax(0), range(4)])
    found = sorted(regression.principal_axes(diffs, 3).collect(), key=lambda r: r.feature_id)
    assert np.allclose([[r.pc1, r.pc2, r.pc3] for r in found], want[:, :3])
    assert np.allclose([found[0].explained_1, found[0].explained_3], (values**2 / (values**2).sum())[[0, 2]])
