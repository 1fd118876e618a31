"""Exact seeded sampling, hold-out splits and balanced unions."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from tablesmith.operators import prepare as pr
from tablesmith.operators.repair import repair_ratio
from tablesmith.sources.tables import content_key, number_rows, read_table


def _rows(spark, n=1000):
    # repeated rows on purpose: every row value appears twice
    data = [(i % (n // 2), float(i % 7)) for i in range(n)]
    df = spark.createDataFrame(data, "k bigint, v double")
    return df.withColumn("_pos", F.monotonically_increasing_id())


def test_sample_exact_size_and_submultiset(spark):
    df = _rows(spark).cache()
    key = [F.col("_pos")]
    s = pr.sample_exact(df, 300, key, 42)
    got = [tuple(r) for r in s.select("k", "v").collect()]
    assert len(got) == 300
    full = Counter(tuple(r) for r in df.select("k", "v").collect())
    assert not (Counter(got) - full)
    again = sorted(tuple(r) for r in pr.sample_exact(df.repartition(5), 300, key, 42).select("_pos").collect())
    assert again == sorted(tuple(r) for r in s.select("_pos").collect())
    assert pr.sample_exact(df, 5000, key, 42).count() == 1000


def test_holdout_split_exact_share(spark):
    df = _rows(spark, 101)
    out = pr.holdout_split(df, [F.col("_pos")], 0.3, 42)
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts["test"] == math.ceil(0.3 * 101) and counts["train"] == 101 - counts["test"]


def test_balanced_union(spark):
    real = _rows(spark, 100)
    syn = _rows(spark, 40)
    out = pr.balanced_union(real, syn, [F.col("_pos")], [F.col("_pos")], 42)
    counts = {r["is_real"]: r["count"] for r in out.groupBy("is_real").count().collect()}
    assert counts == {1: 40, 0: 40}


def test_drop_incomplete_keeps_repeats(spark):
    df = spark.createDataFrame([(1.0, "a"), (1.0, "a"), (float("nan"), "b"), (None, "c"), (2.0, None), (3.0, "")], "x double, s string")
    assert sorted(tuple(r) for r in pr.drop_incomplete(df).collect()) == [(1.0, "a"), (1.0, "a"), (3.0, "")]


def test_encode_labels_shared_code_point_order(spark):
    real = spark.createDataFrame([("b",), ("a",), (None,)], "m string")
    syn = spark.createDataFrame([("B",), ("a ",)], "m string")
    codes = {r["value"]: r["code"] for r in pr.encode_labels(real, syn).collect()}
    assert codes == {"B": 0, "a": 1, "a ": 2, "b": 3, "nan": 4}


def test_any_storage_of_the_same_rows_gives_the_same_draws(spark, tmp_path):
    rows = [(i % 900, None if i % 5 else float(i % 7), "ab"[i % 2]) for i in range(1500)]
    df = spark.createDataFrame(rows, "k bigint, v double, side string")
    df.coalesce(1).write.parquet(str(tmp_path / "one.parquet"))
    df.repartition(3).write.parquet(str(tmp_path / "three.parquet"))
    df.write.partitionBy("side").parquet(str(tmp_path / "folders.parquet"))
    samples, splits, repairs = [], [], []
    for name in ("one", "three", "folders"):
        stored = read_table(spark, str(tmp_path), name).select("k", "v", "side")
        keyed = number_rows(stored)
        samples.append(sorted(map(str, pr.sample_exact(keyed, 701, ["_content", "_copy"]).drop("_content", "_copy").collect())))
        splits.append(sorted(map(str, pr.holdout_split(keyed, ["_content", "_copy"]).drop("_content", "_copy").collect())))
        repairs.append(sorted(map(str, repair_ratio(stored, "v", "k", content_key(stored), 1, (2.5, 3.5)).collect())))
    assert len(samples[0]) == 701
    for found in (samples, splits, repairs):
        assert found[0] == found[1] == found[2]
