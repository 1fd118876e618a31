"""Whole jobs on small tables written by the test: what goes in decides what must come out."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesmith.jobs import exchange, generation, profiling, quality, streams

START = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def folder(spark):
    """Made-up uploads: mining reports, patients and station readings with known faults."""
    root = tempfile.mkdtemp(prefix="tables-")
    draw = np.random.default_rng(1)

    def store(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))

    tonnage = draw.uniform(100, 900, 200)
    mining = [("MINE001", (START + dt.timedelta(days=i)).date(), float(t), float(t) * (9.0 if i % 10 == 0 else 3.0), 2.0, 12.0, 900.0 + i) for i, t in enumerate(tonnage)]
    columns = "mine_id string, date date, tonnage double, energy_used double, ore_grade double, equipment_hours double, maintenance_cost double"
    store("mine_production", mining, columns)
    noise = [("noise", m, d, float(draw.uniform(5000, 9000)), 1.0, g, h, c) for m, d, _, _, g, h, c in mining]
    good = [("good", m, d, t + 1, (t + 1) * 3, g, h, c) for m, d, t, _, g, h, c in mining]
    store("synthetic_production", [*noise, *good, *(("good", *r) for r in mining)], f"candidate_id string, {columns}")
    store("station_output", [("S1", START + dt.timedelta(minutes=15 * i), 400.0 + i, 500.0, 80.0) for i in range(200)], "station_id string, timestamp timestamp_ntz, power_output double, max_capacity double, efficiency double")
    patients = [(f"PT_{i}", 30.0 + i % 40, "Male", 70.0 if i % 20 == 0 else 130.0, 80.0 + i % 7, "Healthy", START + dt.timedelta(hours=i)) for i in range(100)]
    store("patient_records", patients, "patient_id string, age double, gender string, blood_pressure_systolic double, blood_pressure_diastolic double, diagnosis string, registered_at timestamp_ntz")
    readings = [(i, START, START + dt.timedelta(seconds=i), float(i % 50), None if i % 4 == 0 else "clear") for i in range(2000)]
    store("equipment_telemetry", readings, "reading_id bigint, timestamp timestamp_ntz, received_at timestamp_ntz, vibration_level double, weather_condition string")
    return root


def test_validation_and_repair(spark, folder):
    results = {(r.rule, r.stage): r for r in quality.validate_and_repair_mining(spark, folder).collect()}
    assert results["mining_domain", "before"].violations == 20 and results["mining_domain", "after"].violations == 0
    people = quality.validate_and_repair_patients(spark, folder)
    assert people.count() == 100 and people.where("blood_pressure_systolic <= blood_pressure_diastolic").count() == 0
    assert people.where("blood_pressure_systolic = 130").count() == 95
    stations = quality.validate_and_repair_stations(spark, folder)
    assert stations.count() == 200 and stations.where("power_output > max_capacity").count() == 0
    assert stations.where("power_output = 400 + (unix_timestamp(timestamp) - unix_timestamp(timestamp '2025-01-01')) / 900").count() == 101


def test_stream_repair_keeps_every_row(spark, folder):
    out = streams.stream_station_repair(spark, folder)
    assert out.count() == 200 and out.select("timestamp").distinct().count() == 200
    low, high = out.where("timestamp > timestamp_ntz '2025-01-02 01:00:00'").agg(F.min("power_output"), F.max("power_output")).first()
    assert 350 <= low and high <= 475


def test_profiles(spark, folder):
    rows = {r.column_name: r for r in profiling.upload_profile_preview(spark, folder).collect()}
    assert rows["age"].row_count == 100 and rows["age"].column_count == 7 and (rows["age"].min_value, rows["age"].max_value) == (30, 69)
    assert [json.loads(x)["patient_id"] for x in rows["gender"].preview] == [f"PT_{i}" for i in range(5)]
    found = {r.column_name: r for r in profiling.approx_column_profile(spark, folder).collect()}
    assert found["weather_condition"].non_null_count == 1500 and found["weather_condition"].approx_distinct == 1
    assert found["reading_id"].approx_distinct == pytest.approx(2000, rel=0.05)
    assert [found["vibration_level"][q] for q in ("q25", "q50", "q75")] == pytest.approx([12, 24, 37], abs=1)


def test_best_candidate_is_published_without_copies(spark, folder):
    out = exchange.publish_best_candidate(spark, folder)
    real = {r.tonnage for r in spark.read.parquet(f"{folder}/mine_production.parquet").collect()}
    rows = out.collect()
    assert len(rows) == 200 and {r.candidate_id for r in rows} == {"good"} and not {r.tonnage for r in rows} & real


def test_industries(spark, folder):
    made = {(r.industry, r.kind): r for r in generation.generate_by_industry(spark, folder).collect()}
    assert len(made) == 10 and {r.row_count for r in made.values()} == {200}
    assert made["mining", "timeseries"].generator == "generate_mining_series" and made["Mining", "timeseries"].generator == "generate_sensor_series"
    assert made["healthcare", "geospatial"].column_names == ["location_id", "latitude", "longitude", "elevation", "category"]
