"""Synthesizers: sizes, kept values and ranges, and the dependence each one should
keep or lose, on generated tables with planted structure."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesmith.functions import draws as D
from tablesmith.operators import synth as sy


@pytest.fixture(scope="module")
def correlated(spark):
    k = [F.col("id")]
    x = D.normal(0, 1, 1, "x", k)
    e1 = D.normal(0, 1, 1, "e1", k)
    e2 = D.normal(0, 1, 1, "e2", k)
    df = spark.range(0, 6000).select(
        "id",
        x.alias("x"),
        (0.8 * x + 0.6 * e1).alias("y"),
        (-0.5 * x + 0.866 * e2).alias("z"),
        F.when(x > 0.5, F.lit("hi")).otherwise(F.lit("lo")).alias("label"),
        F.date_add(F.lit("2025-01-01").cast("date"), (D.uniform(1, "d", k) * 100).cast("int")).alias("day"),
    )
    df = df.drop("id").cache()
    yield df
    df.unpersist()


def _corr(df, a, b):
    return df.agg(F.corr(a, b)).first()[0]


def test_copula_keeps_planted_correlation(spark, correlated):
    out = sy.copula_synthesis(correlated, 8000, 7)
    assert out.count() == 8000 and out.na.drop().count() == 8000
    assert _corr(out, "x", "y") == pytest.approx(0.8, abs=0.05)
    assert _corr(out, "x", "z") == pytest.approx(-0.5, abs=0.05)
    real_days = {r[0] for r in correlated.select("day").distinct().collect()}
    assert {r[0] for r in out.select("day").distinct().collect()} <= real_days | {None} or out.agg(F.min("day")).first()[0] >= min(real_days)
    assert set(r[0] for r in out.select("label").distinct().collect()) <= {"hi", "lo"}
    same = sy.copula_synthesis(correlated.repartition(3), 8000, 7).agg(F.sum("x")).first()[0]
    assert same == pytest.approx(out.agg(F.sum("x")).first()[0])


def test_independent_loses_correlation(spark, correlated):
    out = sy.independent_synthesis(correlated, 8000, 7)
    assert out.count() == 8000
    assert abs(_corr(out, "x", "y")) < 0.05
    assert out.agg(F.avg("y")).first()[0] == pytest.approx(correlated.agg(F.avg("y")).first()[0], abs=0.05)


@pytest.fixture(scope="module")
def bimodal(spark):
    k = [F.col("id")]
    seg = F.when(F.col("id") % 50 == 0, F.lit("rare")).when(F.col("id") % 2 == 0, F.lit("up")).otherwise(F.lit("down"))
    x = D.normal(0, 1, 2, "x", k)
    df = spark.range(0, 6000).select(
        "id",
        seg.alias("segment"),
        x.alias("x"),
    ).withColumn(
        "y",
        F.when(F.col("segment") == "up", 10 + 2 * F.col("x")).when(F.col("segment") == "down", -10 - 2 * F.col("x")).otherwise(F.lit(50.0))
        + D.normal(0, 0.5, 2, "noise", k),
    )
    df = df.drop("id").cache()
    yield df
    df.unpersist()


def test_conditional_keeps_each_segment(spark, bimodal):
    out = sy.conditional_synthesis(bimodal, 6000, 3, "segment")
    means = {r[0]: r[1] for r in out.groupBy("segment").agg(F.avg("y")).collect()}
    assert means["up"] == pytest.approx(10, abs=0.5) and means["down"] == pytest.approx(-10, abs=0.5)
    assert means["rare"] == pytest.approx(50, abs=2.0)
    up = out.filter("segment = 'up'")
    assert _corr(up, "x", "y") > 0.9


def test_conditional_keeps_a_segment_with_gaps_in_every_row(spark, bimodal):
    gaps = spark.range(600).select(
        F.lit("gaps").alias("segment"),
        F.when(F.col("id") % 2 == 0, F.lit(7.0) + F.col("id") % 3).alias("x"),
        F.when(F.col("id") % 2 == 1, F.lit(-70.0)).otherwise(F.lit(float("nan"))).alias("y"),
    )
    out = sy.conditional_synthesis(bimodal.union(gaps), 6600, 3, "segment")
    got = out.filter("segment = 'gaps'").agg(F.count("x"), F.avg("x"), F.avg("y")).first()
    assert out.count() == 6600 and got[0] == pytest.approx(600, abs=100)
    assert got[1] == pytest.approx(8, abs=0.5) and got[2] == pytest.approx(-70)


def test_conditional_fits_many_segments_at_once(spark):
    x = D.normal(0, 1, 1, "x", ["id"])
    df = spark.range(12_000).select(F.format_string("s%04d", F.col("id") % 3000).alias("segment"), x.alias("x"), (F.col("id") % 3000 + 3 * x).alias("y"))
    out = sy.conditional_synthesis(df, 12_000, 3, "segment")
    inner = out.withColumn("own", F.col("y") - F.substring("segment", 2, 4).cast("int"))
    assert out.groupBy("segment").count().where("count = 4").count() == 3000 and _corr(inner, "x", "own") > 0.99
    assert "FlatMapGroupsInPandas" not in out._jdf.queryExecution().toString()  # one call for each segment takes hours for millions


def test_noisy_marginals_stay_in_domain(spark, correlated):
    doms = {"x": sy.NumericDomain(-4, 4, 16), "label": ["hi", "lo", "mid"]}
    out = sy.noisy_marginal_synthesis(correlated, 5000, 1.0, doms, 11)
    assert out.columns == ["x", "label"] and out.count() == 5000
    r = out.agg(F.min("x"), F.max("x")).first()
    assert -4 <= r[0] and r[1] <= 4
    share_hi = out.filter("label = 'hi'").count() / 5000
    real_hi = correlated.filter("label = 'hi'").count() / correlated.count()
    assert share_hi == pytest.approx(real_hi, abs=0.03)


def test_geo_jitter_keeps_box_and_nulls(spark):
    rows = [(f"S{i}", -24.0 + (i % 10) * 0.1, 116.0 + (i % 7) * 0.2) for i in range(300)] + [("SN", None, None)]
    df = spark.createDataFrame(rows, "site_id string, latitude double, longitude double")
    out = sy.geo_jitter(df, "latitude", "longitude", 0.05, [F.col("site_id")], 1)
    b = out.agg(F.min("latitude"), F.max("latitude")).first()
    assert b[0] >= -24.0 and b[1] <= -23.1
    assert out.filter("site_id = 'SN'").first()["latitude"] is None
    moved = out.join(df.withColumnRenamed("latitude", "lat0").select("site_id", "lat0"), "site_id").filter("lat0 IS NOT NULL")
    assert moved.filter("latitude != lat0").count() > 250


def test_timeseries_continues_the_grid(spark):
    ts = spark.range(0, 24 * 20).select(
        F.timestamp_add("HOUR", F.col("id"), F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")).alias("ts"),
        (100 + 0.1 * F.col("id") + 10 * F.sin(2 * np.pi * F.col("id") / 24)).alias("v"),
    )
    out = sy.timeseries_synthesis(ts, "ts", "v", 3600, 24, 3)
    assert out.count() == 480
    first = out.agg(F.min("ts")).first()[0]
    assert str(first) == "2025-01-21 00:00:00"
    assert out.agg(F.avg("v")).first()[0] == pytest.approx(100 + 0.1 * (480 + 479 / 2), abs=1.0)


def test_every_category_gets_its_share(spark):
    """One site in half of the rows, 200 sites in one row each, and text that belongs to its site."""
    df = spark.range(1000).select(
        F.when(F.col("id") < 500, "busy").when(F.col("id") < 800, "calm").otherwise(F.concat(F.lit("rare"), F.col("id"))).alias("site"),
        F.col("id").cast("double").alias("x"),
        F.when(F.col("id") < 500, F.lit("b")).when(F.col("id") >= 800, F.lit("r")).alias("note"),
    )
    sizes = {n: {r[0]: r[1] for r in sy.conditional_synthesis(df, n, 3, "site").groupBy("site").count().collect()} for n in (1000, 300, 100)}
    assert sizes[1000] == {r[0]: r[1] for r in df.groupBy("site").count().collect()}
    assert len(sizes[300]) == 202 and sum(sizes[300].values()) == 300 and sizes[300]["busy"] > sizes[300]["calm"] > 20
    assert sum(sizes[100].values()) == 100
    notes = {tuple(r) for r in sy.conditional_synthesis(df, 1000, 3, "site").select(F.substring("site", 1, 1), "note").distinct().collect()}
    assert notes == {("b", "b"), ("c", None), ("r", "r")}


def test_columns_without_values_keep_their_rows(spark, correlated):
    empty = correlated.withColumn("none", F.lit(None).cast("string"))
    for out in (sy.independent_synthesis(empty, 500, 1), sy.copula_synthesis(empty, 500, 1)):
        assert out.count() == 500 and out.where("none is not null").count() == 0


def test_many_categories_are_drawn_by_share(spark):
    df = spark.range(20_000).select(F.when(F.col("id") < 10_000, F.lit("common")).otherwise(F.col("id").cast("string")).alias("c"))
    out = sy.independent_synthesis(df, 20_000, 1)
    assert out.where("c = 'common'").count() == pytest.approx(10_000, abs=300)
    assert out.where("c <> 'common'").distinct().count() == pytest.approx(10_000 * (1 - np.exp(-1)), abs=300)
