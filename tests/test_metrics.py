"""Evaluation metrics on a tiny real/synthetic pair with known answers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesmith.operators import evaluate as ev
from tablesmith.operators.ranks import auto_buckets, cumulative_counts, exact_quantile


@pytest.fixture(scope="module")
def pair(spark):
    real = spark.createDataFrame([(1.0, "a"), (2.0, "a"), (3.0, "b"), (4.0, "b")], "x double, c string")
    syn = spark.createDataFrame([(3.0, "b"), (4.0, "b"), (5.0, "c"), (6.0, "c")], "x double, c string")
    return real, ev.with_candidate(syn, "s")


def test_ks_and_drift(pair):
    real, syn = pair
    assert ev.ks_test(real, syn).first()["ks_statistic"] == pytest.approx(0.5)
    d = ev.numeric_drift(real, syn).first()
    assert (d["mean_diff"], d["std_diff"], d["median_diff"]) == pytest.approx((2.0, 0.0, 2.0))
    c = ev.categorical_drift(real, syn).first()
    assert c["js_divergence"] == pytest.approx(0.346574, abs=1e-6)
    assert c["overlap"] == pytest.approx(1 / 3)
    assert (c["real_categories"], c["syn_categories"]) == (2, 2)


def test_single_numeric_column_gives_correlation_score_50(pair):
    real, syn = pair
    assert ev.quick_score(real, syn).first()["correlation_score"] == 50.0


def test_bucketed_running_sums_equal_one_window(spark):
    rng = np.random.default_rng(1)
    rows = [(g, float(v), 1) for g in ("p", "q") for v in rng.integers(0, 50, size=300)]
    df = spark.createDataFrame(rows, "g string, v double, c int").groupBy("g", "v").agg(F.sum("c").alias("c"))
    one = sorted(cumulative_counts(df, ["g"], "v", "c", "cum", 1).collect())
    many = sorted(cumulative_counts(df, ["g"], "v", "c", "cum", 6).collect())
    assert one == many
    text = df.withColumn("v", F.format_string("%05.1f", "v"))
    assert sorted(cumulative_counts(text, ["g"], "v", "c", "cum", 1).collect()) == sorted(
        cumulative_counts(text, ["g"], "v", "c", "cum", 5).collect()
    )


def test_running_sums_over_several_buckets_use_every_core(spark):
    cores = spark.sparkContext.defaultParallelism
    assert auto_buckets(spark.range(10), rows_per_bucket=10) == 1
    assert auto_buckets(spark.range(11), rows_per_bucket=10) == cores
    assert auto_buckets(spark.range(10 * cores), spark.range(1), rows_per_bucket=10) == cores + 1


def test_exact_quantile_matches_numpy(spark):
    vals = [float(v) for v in np.random.default_rng(2).normal(size=501)] + [1.0] * 40
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    for p in (0.05, 0.5, 0.9):
        got = exact_quantile(df, [], "v", p, buckets=4).first()["quantile"]
        assert math.isclose(got, float(np.percentile(vals, 100 * p)), rel_tol=1e-12)


def test_exact_quantile_grid_matches_numpy_for_dense_and_sparse_grids(spark):
    from tablesmith.operators.ranks import exact_quantile_grid

    for n in (7, 160, 3000):
        vals = [float(v) for v in np.random.default_rng(n).integers(0, max(3, n // 3), size=n)]
        df = spark.createDataFrame([("c", v) for v in vals], "column_name string, value double")
        grid = exact_quantile_grid(df, ["column_name"], "value", 101).first()["grid"]
        want = np.percentile(vals, np.linspace(0, 100, 101))
        assert np.allclose(grid, want)


def test_approximate_ks_is_close_to_exact(spark):
    rng = np.random.default_rng(4)
    real = spark.createDataFrame([(float(v),) for v in rng.normal(size=3000)], "x double")
    syn = spark.createDataFrame(
        [(c, float(v)) for c, loc in (("near", 0.05), ("far", 0.8)) for v in rng.normal(loc=loc, size=700)],
        "candidate_id string, x double",
    )
    exact = {r["candidate_id"]: r for r in ev.ks_test(real, syn).collect()}
    approx = {r["candidate_id"]: r for r in ev.approx_ks_test(real, syn).collect()}
    for c in ("near", "far"):
        assert abs(exact[c]["ks_statistic"] - approx[c]["ks_statistic"]) <= 0.01
        assert (exact[c]["n_real"], exact[c]["n_syn"]) == (approx[c]["n_real"], approx[c]["n_syn"])
