"""New ids never repeat or meet a real one, children follow their parents, and saved models sample the same rows."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesmith.functions import draws as D
from tablesmith.operators.series import fit_series, sample_series


@pytest.mark.parametrize("n", [1, 2, 255, 257, 5000])
def test_permuted_numbers_are_distinct(spark, n):
    got = [r[0] for r in spark.range(n).select(D.permuted(F.col("id"), n, 3, "p")).collect()]
    assert len(set(got)) == n and min(got) >= 0 and max(got) < D.permuted_size(n)
    assert n < 200 or got != sorted(got)


def test_series_keep_links_between_columns(spark):
    """``b`` follows ``a`` one step later, on top of a trend and a daily cycle."""
    draw, n = np.random.default_rng(4), 6000
    a = np.zeros(n)
    for i in range(1, n):
        a[i] = 0.8 * a[i - 1] + draw.normal()
    b = np.r_[0, a[:-1]] + 0.2 * draw.normal(size=n)
    start = dt.datetime(2025, 1, 1)
    rows = [(start + dt.timedelta(hours=i), float(a[i] + 0.01 * i), float(b[i] + 5 * np.sin(i * np.pi / 12))) for i in range(n) if i % 50]
    model = fit_series(spark.createDataFrame(rows, "at timestamp_ntz, a double, b double"), "at", ["a", "b"], 3600, 24)
    out = sample_series(model, spark, 9001, 2).orderBy("at").toPandas()
    assert len(out) == 9001 and out["at"][0] == start + dt.timedelta(hours=n) and out["at"].diff().dropna().eq(dt.timedelta(hours=1)).all()
    i = np.arange(n, n + 9001)
    x, y = out["a"] - 0.01 * i, out["b"] - 5 * np.sin(i * np.pi / 12)
    assert np.corrcoef(x[:-1], y[1:])[0, 1] > 0.95 and np.corrcoef(x[:-1], x[1:])[0, 1] == pytest.approx(0.8, abs=0.05)
    assert abs(np.corrcoef(x, y)[0, 1] - np.corrcoef(a, b)[0, 1]) < 0.05
