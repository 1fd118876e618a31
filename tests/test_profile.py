"""Profiles, checks and comparisons of small tables give the values worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesmith.operators import evaluate as ev
from tablesmith.operators import prepare as pr
from tablesmith.operators import validate as va
from tablesmith.plans.templates import ENERGY

NAN = float("nan")


@pytest.fixture(scope="module")
def visits(spark):
    """Made-up visits: 40 rows with gaps, padded labels and a NaN."""
    start = dt.datetime(2025, 3, 1, 8)
    rows = [
        (f"V{i:02d}", " yes" if i % 4 == 0 else "yes" if i % 4 < 3 else None, f"note {i}", NAN if i == 7 else i / 4, i % 3, start + dt.timedelta(minutes=i, microseconds=i * 500), i % 2 == 0)
        for i in range(40)
    ]
    return spark.createDataFrame(rows, "visit_id string, paid string, note string, cost double, room bigint, at timestamp_ntz, open boolean")


@pytest.mark.parametrize("buckets", [1, 5])
def test_descents_in_any_number_of_ranges(spark, buckets):
    values = [1, 2, 2, None, 1, 5, 4, 4, 9, 3] * 7
    df = spark.createDataFrame(list(enumerate(values)), "i int, v int").repartition(4)
    got = {r.i for r in va.descents(df, "v", ["i"], buckets).where("_descends").collect()}
    assert got == {i for i, v in enumerate(values) if v is None or (i and values[i - 1] is not None and values[i - 1] > v)}


def test_standardize(spark):
    real = spark.createDataFrame([(1.0, 5), (3.0, 5), (None, 5), (NAN, 5)], "x double, k int")
    syn = spark.createDataFrame([("a", 7.0, 6)], "candidate_id string, x double, k int")
    spread = np.std([1, 3, 0, 0])
    out = pr.standardize(real, syn).orderBy("side", "x").collect()
    assert [(r.side, r.candidate_id) for r in out] == [("real", None)] * 4 + [("synthetic", "a")]
    assert [r.x for r in out] == pytest.approx([-1 / spread, -1 / spread, 0, 2 / spread, 6 / spread]) and [r.k for r in out] == [0, 0, 0, 0, 1]


def test_schema_and_category_checks(spark):
    rows = [("STATION_A", 900.0, 400.0, 80.0), ("OTHER", -1.0, 700.0, NAN), (None, 5.0, None, 96.0), ("OTHER", 1001.0, 1000.0, 70.0)]
    df = spark.createDataFrame(rows, "station_id string, power_output double, max_capacity double, efficiency double").withColumn("more", F.lit(1))
    assert {tuple(r) for r in va.validate_schema(df, ENERGY).collect()} == {
        ("missing_column", "timestamp", 1), ("extra_column", "more", 1),
        ("null", "station_id", 1), ("null", "max_capacity", 1), ("null", "efficiency", 1),
        ("below_min", "power_output", 1), ("above_max", "power_output", 1), ("below_min", "max_capacity", 1), ("above_max", "efficiency", 1),
        ("unknown_category", "station_id", 1),
    }
    assert [tuple(r) for r in va.check_categories(df, {"station_id": ["STATION_A"], "more": []}).collect()] == [("station_id", "OTHER", 2)]


def test_correlation_matrices(spark):
    draw = np.random.default_rng(1)
    a, b = draw.normal(size=(50, 3)), draw.normal(size=(30, 3))
    a[:, 2] = 2 * a[:, 0] + a[:, 2]
    real = spark.createDataFrame(a.tolist(), "x double, y double, z double")
    syn = ev.with_candidate(spark.createDataFrame(b.tolist(), "x double, y double, z double"), "s")
    got = {(r.side, r.column_a, r.column_b): r.correlation for r in ev.correlation_matrices(real, syn).collect()}
    assert len(got) == 18
    for side, values in (("real", a), ("s", b)):
        want = np.corrcoef(values.T)
        assert [got[side, p, q] for p in "xyz" for q in "xyz"] == pytest.approx(want.ravel().tolist())
