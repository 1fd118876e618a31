"""Generated tables: exact ids, timestamps and ranges; shares near their weights;
the same rows for the same seed however the work is split."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesmith.functions import draws as D
from tablesmith.operators import generate as G


def test_draws_do_not_depend_on_partitioning(spark):
    base = spark.range(0, 2000)
    one = base.coalesce(1).select("id", D.normal(0, 1, 9, "x", [F.col("id")]).alias("v"))
    many = base.repartition(7).select("id", D.normal(0, 1, 9, "x", [F.col("id")]).alias("v"))
    assert sorted(one.collect()) == sorted(many.collect())


def test_uniforms_are_open_and_flat(spark):
    u = spark.range(0, 200_000).select(D.uniform(1, "u", [F.col("id")]).alias("u"))
    s = u.agg(F.min("u"), F.max("u"), F.avg("u"), F.avg((F.col("u") < 0.1).cast("int"))).first()
    assert 0.0 < s[0] and s[1] < 1.0
    assert s[2] == pytest.approx(0.5, abs=0.005) and s[3] == pytest.approx(0.1, abs=0.005)


def test_mining_series(spark):
    n = 40_000
    df = G.mining_series(spark, n, 42)
    assert df.count() == n
    first = df.orderBy("timestamp").first()
    assert first["timestamp"] == dt.datetime(2025, 1, 1)
    last = df.agg(F.max("timestamp")).first()[0]
    assert last == dt.datetime(2025, 1, 1) + dt.timedelta(minutes=15 * (n - 1))
    bad = df.filter(
        (F.col("tonnage_processed") < 0)
        | ((F.col("tonnage_processed") > 0) & ((F.col("energy_consumption_kwh") / F.col("tonnage_processed") < 2.5)
           | (F.col("energy_consumption_kwh") / F.col("tonnage_processed") > 3.5)))
    ).count()
    assert bad == 0
    shares = {r[0]: r[1] / n for r in df.groupBy("weather_condition").count().collect()}
    assert shares["clear"] == pytest.approx(0.70, abs=0.01) and shares["storm"] == pytest.approx(0.02, abs=0.005)


def test_patients_shapes_and_rules(spark):
    n = 30_000
    df = G.patients(spark, n, 42)
    s = df.agg(F.min("age"), F.max("age"), F.min("systolic_bp"), F.min("diastolic_bp"), F.min("bmi"), F.max("bmi")).first()
    assert s[0] >= 0 and s[1] <= 100 and s[2] >= 80 and s[3] >= 50 and s[4] >= 15 and s[5] <= 50
    assert df.select("patient_id").distinct().count() == n
    assert df.orderBy("patient_id").first()["patient_id"] == "PT_000001"
    g = {r[0]: r[1] / n for r in df.groupBy("gender").count().collect()}
    assert g["F"] == pytest.approx(0.51, abs=0.015)
    kids = df.filter((F.col("age") < 18) & ~F.col("primary_diagnosis").isin("type_2_diabetes", "essential_hypertension", "diabetes_with_hypertension"))
    assert set(r[0] for r in kids.select("primary_diagnosis").distinct().collect()) <= {"healthy", "asthma", "adhd", "allergies"}


def test_sites_stay_in_box_and_near_centres(spark):
    df = G.clustered_sites(spark, 400, 3)
    b = df.agg(F.min("latitude"), F.max("latitude"), F.min("longitude"), F.max("longitude")).first()
    assert -26 <= b[0] and b[1] <= -23 and 115 <= b[2] and b[3] <= 120
    ids = [r[0] for r in df.orderBy("site_id").limit(2).collect()]
    assert ids == ["MINE_001", "MINE_002"]


def test_facility_capacity_ranges(spark):
    df = G.facilities(spark, 5000, 4)
    for name, _, lo, hi in G.FACILITY_TYPES:
        r = df.filter(F.col("facility_type") == name).agg(F.min("capacity_mw"), F.max("capacity_mw")).first()
        assert lo <= r[0] and r[1] <= hi
    assert df.filter((F.col("commissioning_year") < 2000) | (F.col("commissioning_year") > 2023)).count() == 0


def test_patient_monitoring_keys(spark):
    pts = spark.createDataFrame([("PT_1",), ("PT_1",), (" PT_1",), ("PT_2",)], "patient_id string")
    df = G.patient_monitoring(pts, 42, hours=2)
    assert df.count() == 3 * 24
    assert df.select("patient_id", "timestamp").distinct().count() == 3 * 24


def _steps(df, step):
    got = [r[0] for r in df.select("timestamp").orderBy("timestamp").collect()]
    assert got == [dt.datetime(2025, 1, 1) + i * step for i in range(len(got))]


def test_grid_series(spark):
    df = G.grid_series(spark, 20_000, 42)
    _steps(df, dt.timedelta(hours=1))
    x = df.orderBy("timestamp").toPandas()
    i = np.arange(len(x))
    base = (1000 + 500 * np.sin(2 * np.pi * i / 24)) * (1 + 0.3 * np.sin(2 * np.pi * i / 8760))
    rest = (x["power_demand_mw"] - base)[base > 500]
    assert x["power_demand_mw"].min() >= 100 and (rest > 125).mean() == pytest.approx(0.03 * 0.93 + 0.006, abs=0.006)
    assert rest.between(-150, 150).mean() > 0.95 and (x["power_generation_mw"] / x["power_demand_mw"]).between(1.05, 1.15).all()
    assert x["frequency_hz"].std() == pytest.approx(0.1, rel=0.03) and x["voltage_kv"].mean() == pytest.approx(400, abs=0.2)
    assert x["efficiency_percent"].between(85, 95).all() and x["carbon_intensity_g_kwh"].between(200, 400).all()
    assert x["station_id"].value_counts(normalize=True).to_dict() == pytest.approx(dict.fromkeys(["GRID_A", "GRID_B", "GRID_C"], 1 / 3), abs=0.015)


def test_vitals_series(spark):
    df = G.vitals_series(spark, 20_000, 42)
    _steps(df, dt.timedelta(minutes=5))
    x = df.toPandas()
    assert set(x["patient_id"]) == {f"P{i:04d}" for i in range(1, 101)} and x["heart_rate_bpm"].between(50, 180).all()
    slope = np.polyfit(x["heart_rate_bpm"], x["systolic_bp_mmhg"], 1)[0]
    assert slope == pytest.approx(0.3, abs=0.02) and x["diastolic_bp_mmhg"].mean() / x["systolic_bp_mmhg"].mean() == pytest.approx(0.67, abs=0.005)
    assert x["oxygen_saturation_percent"].between(95, 100).all() and x["alert_triggered"].mean() == pytest.approx(0.02, abs=0.005)
    assert x["activity_level"].value_counts(normalize=True).to_dict() == pytest.approx({"rest": 0.6, "light": 0.25, "moderate": 0.1, "high": 0.05}, abs=0.015)


def test_patient_monitoring_uses_many_tasks(spark):
    """A short list of ids must not leave all their readings to one task."""
    df = G.patient_monitoring(spark.range(200).selectExpr("cast(id as string) as patient_id"), 42)
    assert df.select(F.spark_partition_id()).distinct().count() >= spark.sparkContext.defaultParallelism // 2


def test_sensor_series_and_points(spark):
    df = G.sensor_series(spark, 10_000, 42)
    _steps(df, dt.timedelta(hours=1))
    x = df.orderBy("timestamp").toPandas()
    i = np.arange(len(x))
    rest = x["value"] - (100 + 20 * i / (len(x) - 1) + 10 * np.sin(2 * np.pi * i / 24))
    assert rest.abs().max() < 0.6 and rest.std() == pytest.approx(0.1, rel=0.03)
    assert x["quality"].value_counts(normalize=True).to_dict() == pytest.approx({"good": 0.8, "fair": 0.15, "poor": 0.05}, abs=0.015)
    p = G.points(spark, 12_000, 42).toPandas()
    assert sorted(p["location_id"])[0] == "LOC_0001" and p["location_id"].is_unique and p["elevation"].between(0, 1000).all()
    assert np.histogram(p["latitude"], 6, (-90, 90))[0] / len(p) == pytest.approx([1 / 6] * 6, abs=0.015)
    assert p["longitude"].between(-180, 180).all() and p["category"].eq("urban").mean() == pytest.approx(0.5, abs=0.02)
