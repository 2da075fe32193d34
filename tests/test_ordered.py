"""Exact quantiles of many columns, with only the values near them ranked."""

from __future__ import annotations

import numpy as np
import pytest

from paysift.operators.encoding import fit_robust_scaler
from paysift.operators.ordered import exact_quantiles, near_quantiles

QS = [0.25, 0.5, 0.75]


@pytest.mark.parametrize("n", [1, 2, 3, 7, 250, 30_000])
def test_quantiles_survive_merging(spark, n):
    rng = np.random.default_rng(n)
    spread, tied = rng.lognormal(3, 2, n), rng.integers(0, 3, n).astype(float)
    rows = spark.createDataFrame([(float(a), float(b), None, 7.0) for a, b in zip(spread, tied)],
                                 "spread double, tied double, missing double, fixed double")
    cols = rows.columns
    merged = near_quantiles(rows, cols, QS)
    found = {r["feature"]: r for r in exact_quantiles(merged, cols, QS).collect()}
    for name, values in (("spread", spread), ("tied", tied), ("fixed", np.full(n, 7.0))):
        assert [found[name][f"q{i}"] for i in range(3)] == pytest.approx(list(np.quantile(values, QS)), rel=1e-12)
    assert found["missing"]["q1"] is None
    if n == 30_000:
        assert merged.select("spread").distinct().count() < n / 50


def test_scaler_of_an_empty_table_has_no_values(spark):
    rows = spark.createDataFrame([], "a double, b int")
    assert {(r["feature"], r["median"]) for r in fit_robust_scaler(rows, ["a", "b"]).collect()} == {("a", None), ("b", None)}
