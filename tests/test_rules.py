"""Rule checks and repairs on the rule-edge rows: nulls, ties and bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablesmith.operators import repair as rp
from tablesmith.operators import validate as va
from tablesmith.plans.templates import MINING


@pytest.fixture(scope="module")
def edges(spark):
    rows = [(1, 0.0, 0.0), (2, 6.0, 2.0), (3, 9.0, 2.0), (4, None, 1.0), (5, -1.0, None), (6, None, 4.0)]
    return spark.createDataFrame(rows, "row_id bigint, a double, b double")


def _one(df):
    r = df.first()
    return r["checked"], r["violations"], r["valid"]


def test_not_null_bounds_non_negative_range(edges):
    assert {r["column_name"]: r["violations"] for r in va.per_column(edges, "not_null", ["a"]).collect()} == {"a": 2}
    b = va.check_bounds(edges, {"a": (0.0, 6.0)}).first()
    assert (b["below_min"], b["above_max"], b["valid"]) == (1, 1, False)
    assert va.per_column(edges, "non_negative", ["a"]).first()["violations"] == 3
    assert va.per_column(edges, "range", ["a"], {"a": (0.0, 6.0)}).first()["violations"] == 4


def test_ratio_monotonic_unique(edges):
    r = va.check_ratio(edges, "a", "b", [("band", 2.0, 4.0, False)]).first()
    assert (r["eligible"], r["violations"]) == (4, 3)
    m = va.check_monotonic(edges, "b", ["row_id"]).first()
    assert m["violations"] == 2
    u = va.check_unique(edges, "a").first()
    assert (u["checked"], u["distinct_values"], u["violations"]) == (6, 5, 1)


def test_pair_rules(edges):
    assert _one(va.check_pair(edges, "greater", "a", "b")) == (6, 4, False)
    assert _one(va.check_pair(edges, "at_most", "a", "b")) == (6, 5, False)
    assert _one(va.check_pair(edges.drop("b"), "greater", "a", "b")) == (6, 0, True)


def test_ratio_without_eligible_rows(spark):
    df = spark.createDataFrame([(1.0, 0.0), (2.0, float("nan"))], "a double, b double")
    rows = {r["rule"]: r for r in va.check_ratio(df, "a", "b", [("strict", 2.0, 4.0, False), ("lenient", 2.0, 4.0, True)]).collect()}
    assert rows["strict"]["eligible"] == 0 and rows["strict"]["valid"] is False
    assert rows["lenient"]["valid"] is True


def test_monotonic_across_many_buckets(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("k"), F.when(F.col("id") % 997 == 0, F.col("id") - 5).otherwise(F.col("id")).alias("v"))
    one = va.descents(df, "v", ["k"], buckets=1).filter("_descends").count()
    many = va.descents(df, "v", ["k"], buckets=7).filter("_descends").count()
    assert one == many == 5


def test_repairs_touch_the_right_rows(edges):
    key = [F.col("row_id")]
    f1 = {r["row_id"]: r["a"] for r in rp.repair_ratio(edges, "a", "b", key, 7, (2.5, 3.5)).collect()}
    assert 5.0 <= f1[2] <= 7.0 and 5.0 <= f1[3] <= 7.0 and 2.5 <= f1[4] <= 3.5 and 10.0 <= f1[6] <= 14.0
    assert f1[1] == 0.0 and f1[5] == -1.0
    f2 = {r["row_id"]: r["a"] for r in rp.repair_greater(edges, "a", "b", key, 7).collect()}
    assert 10.0 <= f2[1] <= 30.0 and f2[2] == 6.0 and f2[4] is None
    f3 = {r["row_id"]: r["a"] for r in rp.repair_cap(edges, "a", "b", key, 7).collect()}
    assert 1.4 <= f3[2] <= 1.9 and 1.4 <= f3[3] <= 1.9 and f3[1] == 0.0 and f3[5] == -1.0


def test_repair_is_partition_independent(edges):
    key = [F.col("row_id")]
    a = sorted(rp.repair_ratio(edges.coalesce(1), "a", "b", key, 3).collect())
    b = sorted(rp.repair_ratio(edges.repartition(5), "a", "b", key, 3).collect())
    assert a == b


def test_mining_template_rules_and_repair(spark):
    rules = MINING.rules
    assert [(r.rule_name, r.column) for r in rules].count(("range", "tonnage")) == 1
    assert len(rules) == 10
    rows = [("MINE001", "2025-01-01", 100.0, 100.0, 1.0, 10.0, 600.0), ("MINE001", "2025-01-02", 0.0, 5.0, 1.0, 10.0, 600.0)]
    df = spark.createDataFrame(rows, "mine_id string, date string, tonnage double, energy_used double, ore_grade double, equipment_hours double, maintenance_cost double")
    df = df.withColumn("date", F.to_date("date")).withColumn("_pos", F.monotonically_increasing_id())
    fixed = rp.apply_repairs(df, rules, [F.col("_pos")], 1)
    result = {(r["rule"], r["column_name"]): r for r in va.validate_rules(fixed, rules, ["_pos"]).collect()}
    assert result[("mining_domain", "energy_used")]["violations"] == 0
    assert result[("proportional", "energy_used")]["violations"] == 0
    assert fixed.filter("tonnage = 0").first()["energy_used"] == 5.0


def test_custom_rules_report_broken_expressions(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "t double")
    rows = {r["rule"]: r for r in va.check_custom(df, [("sane", "t BETWEEN 0 AND 150"), ("broken", "no_such_column > 1")]).collect()}
    assert rows["sane"]["violations"] == 2
    assert rows["broken"]["violations"] is None and rows["broken"]["valid"] is False


def test_broken_rules_leave_the_others_alone(spark):
    df = spark.createDataFrame([(1.0, 0, "7", 1), (-2.0, 1, "x", 2)], "t double, flag int, word string, pos int")
    custom = {
        r["rule"]: (r["checked"], r["violations"], r["valid"])
        for r in va.check_custom(df, [("fine", "t > 0"), ("divides", "1 / flag = 1"), ("casts", "cast(word as int) = 7"), ("number", "t + 1"), ("unparsed", "t >"), ("absent", "u > 1")]).collect()
    }
    assert custom.pop("fine") == (2, 1, False)
    assert set(custom.values()) == {(2, None, False)}
    rules = [va.Rule("non_negative", "t"), va.Rule("range", "absent", lo=0, hi=1), va.Rule("unique", "gone"), va.Rule("increasing", "missing"), va.Rule("unique", "flag"), va.Rule("greater", "t", other="nowhere")]
    rows = {(r["rule"], r["column_name"]): r for r in va.validate_rules(df, rules, ["pos"]).collect()}
    assert rows["non_negative", "t"]["violations"] == 1 and rows["unique", "flag"]["valid"]
    broken = [("range", "absent"), ("unique", "gone"), ("increasing", "missing"), ("greater", "t")]
    assert all(rows[k]["violations"] is None and not rows[k]["valid"] for k in broken)
    assert not any(r["table_valid"] for r in rows.values())
