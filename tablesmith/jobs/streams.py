"""Streaming jobs: the stored tables are read as file streams, as they would be
from a landing folder, and processed batch by batch with restartable state."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.streaming import ingest as st
from tablesmith.sources.tables import new_output_dir, read_table, table_glob

SEED = 42


def _schema(spark: SparkSession, root: str, name: str):
    return read_table(spark, root, name).schema


def telemetry_rules(df: DataFrame):
    """Mining rules on a telemetry reading: (name, applies, fails)."""
    t, e = "tonnage_processed", "energy_consumption_kwh"
    everyone = F.lit(True)
    eligible = F.coalesce((F.col(t) > 0) & ~F.isnan(t), F.lit(False))
    ratio = F.try_divide(F.col(e), F.col(t))
    return [
        ("tonnage_non_negative", everyone, ~st.present(df, t) | (F.col(t) < 0)),
        ("energy_non_negative", everyone, ~st.present(df, e) | (F.col(e) < 0)),
        ("energy_ratio", eligible, ~st.present(df, e) | (ratio < 2.0) | (ratio > 4.0)),
    ]


def vitals_rules(df: DataFrame):
    """Bedside rules: pressures present and systolic strictly above diastolic."""
    s, d = "systolic_bp_mmhg", "diastolic_bp_mmhg"
    both = st.present(df, s) & st.present(df, d)
    everyone = F.lit(True)
    return [
        ("pressure_order", everyone, ~(both & F.coalesce(F.col(s) > F.col(d), F.lit(False)))),
        ("pressures_present", everyone, ~both),
    ]


def stream_telemetry_validation(spark: SparkSession, root: str) -> DataFrame:
    """Telemetry checked as it arrives: re-sent messages dropped, failing readings quarantined."""
    target = new_output_dir(spark, "stream_telemetry_validation")
    st.validate_first_arrivals(
        spark, table_glob(root, "equipment_telemetry"), _schema(spark, root, "equipment_telemetry"), target,
        "reading_id", "received_at", telemetry_rules,
    )
    return st.running_counts(spark, target)


def stream_vitals_validation(spark: SparkSession, root: str) -> DataFrame:
    """Bedside readings checked as they arrive: copies dropped, failing readings quarantined."""
    target = new_output_dir(spark, "stream_vitals_validation")
    st.validate_deduplicated(
        spark, table_glob(root, "vital_signs"), _schema(spark, root, "vital_signs"), target, "reading_id", vitals_rules
    )
    return st.running_counts(spark, target)


def telemetry_dedup_upsert(spark: SparkSession, root: str) -> DataFrame:
    """One row per reading id, the earliest arrival, merged batch by batch."""
    target = new_output_dir(spark, "telemetry_dedup_upsert")
    schema = _schema(spark, root, "equipment_telemetry")
    st.upsert_stream(spark, table_glob(root, "equipment_telemetry"), schema, target, ["reading_id"], ["received_at"], highest=False)
    return st.upserted_table(spark, target, schema)


def catalog_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Catalog entries merged by exact name, keeping the latest (then larger id) entry."""
    target = new_output_dir(spark, "catalog_upsert")
    schema = _schema(spark, root, "dataset_catalog")
    st.upsert_stream(spark, table_glob(root, "dataset_catalog"), schema, target, ["name"], ["created_at", "dataset_id"], highest=True)
    return st.upserted_table(spark, target, schema).select("name", "dataset_id", "description", "size_bytes", "created_at", "uploaded_by")


def stream_station_repair(spark: SparkSession, root: str) -> DataFrame:
    """Station readings capped at capacity as they arrive and appended to a repaired table."""
    target = new_output_dir(spark, "stream_station_repair")
    st.repair_stream(spark, table_glob(root, "station_output"), _schema(spark, root, "station_output"), target, SEED)
    return spark.read.parquet(os.path.join(target, "rows"))
