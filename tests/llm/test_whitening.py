"""Whitening against numpy, on made-up vectors."""

import math

import numpy as np
import pytest

from shift_audit.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x string, weight int"


def made_up_vectors():
    """Random vectors, one of them very common, and rows that cannot be used."""
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(size=5).round(2).tolist()) for i in range(40)]
    vectors += [(100 + i, vectors[0][1]) for i in range(30)] + [vectors[1]]
    bad = [(200, None), (201, [1.0, None]), (202, [math.nan, 0.0]), (203, [math.inf, 0.0])]
    return vectors, bad


@pytest.mark.parametrize("by_copies", [False, True])
def test_whitening_equals_numpy(spark, by_copies):
    vectors, bad = made_up_vectors()
    table = spark.createDataFrame([(i, v, "a", 1) for i, v in vectors + bad], SCHEMA)
    rows = whiten(table, 4, by_copies).collect()
    assert sorted((r["vec_id"], r["component"]) for r in rows) == sorted((i, c) for i, _ in vectors for c in (1, 2, 3, 4))

    x = np.floor(np.array([v for _, v in vectors], dtype=np.float32).astype(np.float64) * 256).astype(np.int64)
    fit = x if by_copies else np.unique(x, axis=0)
    n, sums, covariance = len(fit), fit.sum(axis=0), np.cov(fit.T, bias=True)
    variances, axes = np.linalg.eigh(covariance)
    expected = (x - sums / n) @ axes[:, ::-1] / np.sqrt(variances[::-1])
    place = {i: k for k, (i, _) in enumerate(vectors)}
    for component in (1, 2, 3, 4):
        own = {r["vec_id"]: r for r in rows if r["component"] == component}
        got = np.array([own[i]["whitened"] for i, _ in vectors])
        wanted = expected[:, component - 1]
        assert min(np.abs(got - wanted).max(), np.abs(got + wanted).max()) < 1e-9
        for i, r in own.items():
            assert (r["n"], r["deviation"]) == (n, ((n * x[place[i]] - sums) ** 2).sum())
            assert r["explained"] == pytest.approx(variances[-component] / np.trace(covariance))
            assert r["identity_error"] < 1e-9


def test_vectors_without_variance_or_of_other_lengths(spark):
    rows = whiten(spark.createDataFrame([(1, [0.5, 1.0], "", 1), (2, [0.5], "", 1)], SCHEMA)).collect()
    assert {(r["vec_id"], r["component"]): r["whitened"] and abs(round(r["whitened"], 9)) for r in rows} == {
        (1, 1): 1.0, (2, 1): 1.0, (1, 2): None, (2, 2): None}
    alone = whiten(spark.createDataFrame([(1, [3e38, 1.0], "", 1), (None, [3e38, 1.0], "", 1)], SCHEMA)).collect()
    assert {r["whitened"] for r in alone} == {None} and {r["deviation"] for r in alone} == {0} and len(alone) == 4
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
