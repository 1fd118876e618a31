"""Data-quality jobs over the stored tables: rule checks against the domain
templates, seeded repairs, and validate-then-repair runs that store their
output and rule results under the shared output folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions.columns import count_if, missing
from tablesmith.operators import repair as rp
from tablesmith.operators import validate as va
from tablesmith.plans.templates import ENERGY, HEALTHCARE, MINING, Template
from tablesmith.sources.tables import FILE_COL, POS_COL, content_key, new_output_dir, read_table

SEED = 42

STORED_ORDER = [FILE_COL, POS_COL]
ARRIVAL_ORDER = ["received_at", "reading_id"]


def _drop_position(df: DataFrame) -> DataFrame:
    return df.drop(FILE_COL, POS_COL)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Missing values in each station_output column the energy template declares non-nullable."""
    df = read_table(spark, root, "station_output")
    return va.per_column(df, "not_null", ENERGY.required)


def check_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Values below and above the energy template's bounds; missing values pass."""
    return va.check_bounds(read_table(spark, root, "station_output"), ENERGY.limits)


def check_categories(spark: SparkSession, root: str) -> DataFrame:
    """Patient gender and diagnosis values outside the healthcare template's lists."""
    df = read_table(spark, root, "patient_records")
    return va.check_categories(df, HEALTHCARE.allowed)


# User rules checked against the telemetry: name and SQL predicate.
TELEMETRY_CUSTOM_RULES = (
    ("temperature_sane", "equipment_temperature_c BETWEEN 0 AND 150"),
    ("alert_flag", "maintenance_alert IN (0, 1)"),
    ("weather_known", "weather_condition IN ('clear', 'rain', 'wind', 'storm')"),
)


def check_custom(spark: SparkSession, root: str) -> DataFrame:
    """Named SQL predicates over equipment telemetry, failures counted per rule."""
    return va.check_custom(read_table(spark, root, "equipment_telemetry"), TELEMETRY_CUSTOM_RULES)


def check_non_negative(spark: SparkSession, root: str) -> DataFrame:
    """Negative or missing tonnage and energy in production reports."""
    return va.per_column(read_table(spark, root, "mine_production"), "non_negative", ["tonnage", "energy_used"])


def check_range(spark: SparkSession, root: str) -> DataFrame:
    """Production values outside the mining template's inclusive bounds; missing values fail."""
    return va.per_column(read_table(spark, root, "mine_production"), "range", list(MINING.limits), MINING.limits)


def check_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Energy per tonne against the template band and the wider mining domain band."""
    df = read_table(spark, root, "mine_production")
    return va.check_ratio(df, "energy_used", "tonnage", [("proportional", 2.5, 3.5, False), ("mining_domain", 2.0, 4.0, True)])


def check_monotonic(spark: SparkSession, root: str) -> DataFrame:
    """Reading times that go backwards in arrival order, or are missing."""
    df = read_table(spark, root, "equipment_telemetry")
    return va.check_monotonic(df, "timestamp", ARRIVAL_ORDER).select("checked", "violations", "valid")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Surplus rows of patient ids."""
    return va.check_unique(read_table(spark, root, "patient_records"), "patient_id")


def check_greater(spark: SparkSession, root: str) -> DataFrame:
    """Records whose systolic pressure is not above the diastolic."""
    df = read_table(spark, root, "patient_records")
    return va.check_pair(df, "greater", "blood_pressure_systolic", "blood_pressure_diastolic")


def check_at_most(spark: SparkSession, root: str) -> DataFrame:
    """Station readings whose output exceeds capacity."""
    return va.check_pair(read_table(spark, root, "station_output"), "at_most", "power_output", "max_capacity")


def validate_rules(spark: SparkSession, root: str) -> DataFrame:
    """The ten mining template rules on production reports in stored order, with a table verdict."""
    df = read_table(spark, root, "mine_production", position=True)
    return va.validate_rules(df, MINING.rules, STORED_ORDER)


def validate_against_template(spark: SparkSession, root: str) -> DataFrame:
    """Schema findings of production reports against the mining template."""
    return va.validate_schema(read_table(spark, root, "mine_production"), MINING)


def repair_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Energy reset to tonnage x U(2.5, 3.5) on every row with positive tonnage."""
    df = read_table(spark, root, "mine_production")
    return rp.repair_ratio(df, "energy_used", "tonnage", content_key(df), SEED, (2.5, 3.5))


def repair_greater(spark: SparkSession, root: str) -> DataFrame:
    """Systolic pressure raised above diastolic by U(10, 30) where it is not above."""
    df = read_table(spark, root, "patient_records")
    key = content_key(df)
    out = rp.repair_greater(df, "blood_pressure_systolic", "blood_pressure_diastolic", key, SEED, (10.0, 30.0))
    return out


def repair_cap(spark: SparkSession, root: str) -> DataFrame:
    """Output above capacity lowered to capacity x U(0.7, 0.95)."""
    df = read_table(spark, root, "station_output")
    return rp.repair_cap(df, "power_output", "max_capacity", content_key(df), SEED, (0.7, 0.95))


def apply_repairs(spark: SparkSession, root: str) -> DataFrame:
    """All repairs of the mining template's rules applied in order."""
    df = read_table(spark, root, "mine_production")
    return rp.apply_repairs(df, MINING.rules, content_key(df), SEED)


def _validate_and_repair(spark: SparkSession, root: str, table: str, template: Template, job: str, order: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(stored repaired table, stored rule results before and after). Repairs move no row, so the input's order holds for both."""
    df = read_table(spark, root, table, position=True)
    repaired = rp.apply_repairs(df, template.rules, content_key(df), SEED)
    out = new_output_dir(spark, job)
    _drop_position(repaired).write.parquet(os.path.join(out, "repaired"))
    before, after = (va.validate_rules(x, template.rules, order).withColumn("stage", F.lit(stage)) for x, stage in ((df, "before"), (repaired, "after")))
    before.unionByName(after).write.parquet(os.path.join(out, "rule_results"))
    return spark.read.parquet(os.path.join(out, "repaired")), spark.read.parquet(os.path.join(out, "rule_results"))


def validate_and_repair_mining(spark: SparkSession, root: str) -> DataFrame:
    """Mining rules before and after repair; the repaired table and results are stored."""
    _, results = _validate_and_repair(spark, root, "mine_production", MINING, "validate_and_repair_mining", STORED_ORDER)
    return results.select("rule", "column_name", "stage", "checked", "violations", "valid")


def validate_and_repair_patients(spark: SparkSession, root: str) -> DataFrame:
    """Healthcare rules on patient records, pressure pairs repaired; returns the stored repaired table."""
    repaired, _ = _validate_and_repair(spark, root, "patient_records", HEALTHCARE, "validate_and_repair_patients")
    return repaired


def validate_and_repair_stations(spark: SparkSession, root: str) -> DataFrame:
    """Energy rules on station output, output capped at capacity; returns the stored repaired table."""
    repaired, _ = _validate_and_repair(spark, root, "station_output", ENERGY, "validate_and_repair_stations")
    return repaired


TELEMETRY_MEASURES = (
    "tonnage_processed",
    "energy_consumption_kwh",
    "ore_grade_percent",
    "equipment_temperature_c",
    "vibration_level",
)


def first_arrivals(df: DataFrame, key: str = "reading_id", arrival: str = "received_at") -> DataFrame:
    """One row per message key: its earliest arrival (ties are identical copies).

    A grouped ``min_by`` is combined map-side before the shuffle, so a key
    sent many times costs one partial row per partition.
    """
    cols = [c for c in df.columns if c != key]
    best = df.groupBy(key).agg(F.min_by(F.struct(*cols), F.col(arrival)).alias("_row"))
    return best.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols]).select(*df.columns)


def equipment_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """Readings and mining rule failures per machine over deduplicated telemetry."""
    raw = read_table(spark, root, "equipment_telemetry")
    df = first_arrivals(raw)
    t, e = "tonnage_processed", "energy_consumption_kwh"
    eligible = F.coalesce((F.col(t) > 0) & ~F.isnan(t), F.lit(False))
    ratio = F.try_divide(F.col(e), F.col(t))
    bad_ratio = missing(df, e) | (ratio < 2.0) | (ratio > 4.0)
    any_missing = None
    for m in TELEMETRY_MEASURES:
        any_missing = missing(df, m) if any_missing is None else any_missing | missing(df, m)
    return df.groupBy("equipment_id").agg(
        F.min("mine_id").alias("mine_id"),
        F.count(F.lit(1)).cast("bigint").alias("readings"),
        count_if(missing(df, t) | (F.col(t) < 0)).alias("negative_tonnage"),
        count_if(eligible).alias("ratio_checked"),
        count_if(eligible & bad_ratio).alias("ratio_violations"),
        count_if(any_missing).alias("missing_measures"),
    )


def telemetry_rule_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each machine's daily rate of rule violations over first arrivals, to spot equipment that degrades."""
    t, e = F.col("tonnage_processed"), F.col("energy_consumption_kwh")
    raw = read_table(spark, root, "equipment_telemetry")
    df = first_arrivals(raw.select("reading_id", "received_at", "equipment_id", "timestamp", "tonnage_processed", "energy_consumption_kwh"))
    moved = F.coalesce((t > 0) & ~F.isnan(t), F.lit(False))
    ratio = F.try_divide(e, t)
    rules = {
        "tonnage_non_negative": (F.lit(True), missing(df, "tonnage_processed") | (t < 0)),
        "energy_non_negative": (F.lit(True), missing(df, "energy_consumption_kwh") | (e < 0)),
        "energy_ratio": (moved, missing(df, "energy_consumption_kwh") | ~ratio.between(2, 4)),
    }
    counts = [F.struct(F.lit(name).alias("rule"), count_if(subject).alias("checked"), count_if(subject & fails).alias("violations")) for name, (subject, fails) in rules.items()]
    days = df.groupBy("equipment_id", F.to_date("timestamp").alias("day")).agg(F.array(*counts).alias("rules"))
    rows = days.select("equipment_id", "day", F.inline("rules")).where("checked > 0")
    return rows.withColumn("violation_rate", F.col("violations") / F.col("checked"))


def vitals_patient_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per patient over distinct bedside readings: readings, missing pressures and readings
    whose systolic pressure is not above the diastolic."""
    raw = read_table(spark, root, "vital_signs")
    df = raw.dropDuplicates(["reading_id"])
    s, d = "systolic_bp_mmhg", "diastolic_bp_mmhg"
    both = ~missing(df, s) & ~missing(df, d)
    return df.groupBy("patient_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("readings"),
        count_if(~both).alias("missing_pressures"),
        count_if(~(both & F.coalesce(F.col(s) > F.col(d), F.lit(False)))).alias("pressure_order_failures"),
    )
