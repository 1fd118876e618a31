"""Released groups hold at least k rows, and adaptive ones withhold hardly anyone."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tablesmith.functions import draws as D
from tablesmith.operators.anonymize import adaptive_groups, fixed_groups


def _people(spark, n):
    """Made-up people: most are around 40, a few very old, and one city is tiny."""
    k = [F.col("id")]
    return spark.range(n).select(
        F.round(40 + D.normal(0, 15, 1, "age", k)).alias("age"),
        F.when(F.col("id") % 97 == 0, F.lit("x")).when(F.col("id") % 2 == 0, F.lit("f")).otherwise("m").alias("gender"),
        F.when(F.col("id") % 400 == 3, F.lit("tiny")).when(F.col("id") % 5 > 0, F.lit("big")).alias("city"),
        "id",
    ).withColumn("age", F.when(F.col("id") % 50 != 7, F.col("age")))


def test_fixed_groups_keep_rows_that_share_their_values(spark):
    people = _people(spark, 1500)
    rows = people.collect()
    sizes = Counter((r.age, r.gender, r.city) for r in rows)
    want = {r.id for r in rows if sizes[r.age, r.gender, r.city] >= 5}
    assert {r.id for r in fixed_groups(people, ["age", "gender", "city"], 5).collect()} == want


def test_adaptive_groups(spark):
    people = _people(spark, 1500).withColumn("rows", F.lit(1)).withColumn("node", F.lit(2))
    real = {r.id: r for r in people.collect()}
    out = adaptive_groups(people, ["gender", "city"], ["age"], 5)
    assert out.columns == ["age_low", "age_high", "gender", "city", "id", "rows", "node"]
    rows = out.collect()
    assert len({r.id for r in rows}) == len(rows) >= 1495
    groups = Counter((r.age_low, r.age_high, r.gender, r.city) for r in rows)
    assert min(groups.values()) >= 5 and len(groups) > 60
    for r in rows:
        was = real[r.id]
        assert (r.age_low is None and was.age is None) or r.age_low <= was.age <= r.age_high
        assert r.gender in (was.gender, "*") and r.city in (was.city, "*")
    bands = people.withColumn("age", F.floor(F.col("age") / 10))
    assert fixed_groups(bands, ["age", "gender", "city"], 5).count() < len(rows)


def test_several_numbers_and_too_few_rows(spark):
    df = spark.range(400).select((F.col("id") % 20).alias("a"), (F.col("id") / 7).alias("b"))
    out = adaptive_groups(df, [], ["a", "b"], 7)
    sizes = out.groupBy("a_low", "a_high", "b_low", "b_high").count().collect()
    assert sum(r["count"] for r in sizes) == 400 and min(r["count"] for r in sizes) >= 7 and len(sizes) > 20
    assert adaptive_groups(df.limit(6), [], ["a"], 7).count() == 0 and adaptive_groups(df.limit(0), [], ["a"], 2).count() == 0
