"""Test-table generation from column formulas.

Each value is a closed-form function of the row index ``i``, the row count
``n`` and keyed random draws, with no state passed between rows. A table is
therefore one projection over ``spark.range(n)``: it splits into as many
tasks as wanted and gives the same rows for the same seed on any layout.
Cycles follow the row index, and entity ids are drawn per row, so a series
is one shared timeline.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions import draws as D

ROWS_PER_PARTITION = 1_000_000
DEFAULT_START = "2025-01-01 00:00:00"


def row_range(spark: SparkSession, n: int) -> DataFrame:
    """``id`` = 0 .. n-1, split so that no partition holds more than about a million rows."""
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(n / ROWS_PER_PARTITION), 1)
    return spark.range(0, n, 1, parts)


def _i() -> Column:
    return F.col("id")


def _cycle(period: float) -> Column:
    return F.sin(F.lit(2.0 * math.pi) * _i() / F.lit(float(period)))


def _progress(n: int) -> Column:
    """t = i / (n - 1), or 0 when n = 1."""
    return _i() / F.lit(float(n - 1)) if n > 1 else F.lit(0.0)


def _timestamps(start: str, step: dt.timedelta) -> Column:
    micros = int(step / dt.timedelta(microseconds=1))
    return F.timestamp_add("MICROSECOND", _i() * F.lit(micros), F.lit(start).cast("timestamp_ntz"))


def _padded(prefix: str, width: int) -> Column:
    """prefix + (i + 1) zero-padded to at least ``width`` digits (never truncated)."""
    return F.format_string(f"{prefix}%0{width}d", _i() + 1)


def _clip(c: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def generate_table(spark: SparkSession, n: int, columns: Sequence[tuple[str, Column]]) -> DataFrame:
    """A table of n rows whose columns are given as (name, expression over ``id``)."""
    return row_range(spark, n).select(*[expr.alias(name) for name, expr in columns])


def grid_series(spark: SparkSession, n: int, seed: int, start: str = DEFAULT_START,
                step: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Power-grid readings with daily and yearly cycles, noise and demand spikes."""
    k = _i()
    spike = D.choice([0.0, 200.0, -150.0], [0.95, 0.03, 0.02], seed, "grid.spike", k)
    base = (F.lit(1000.0) + F.lit(500.0) * _cycle(24)) * (F.lit(1.0) + F.lit(0.3) * _cycle(8760))
    demand = F.greatest(F.lit(100.0), base + D.normal(0.0, 50.0, seed, "grid.noise", k) + spike)
    x = row_range(spark, n).select(
        "id",
        _timestamps(start, step).alias("timestamp"),
        D.choice(["GRID_A", "GRID_B", "GRID_C"], None, seed, "grid.station", k).alias("station_id"),
        demand.alias("power_demand_mw"),
    )
    return x.select(
        "timestamp",
        "station_id",
        "power_demand_mw",
        (F.col("power_demand_mw") * D.uniform_between(1.05, 1.15, seed, "grid.generation", k)).alias("power_generation_mw"),
        D.normal(50.0, 0.1, seed, "grid.frequency", k).alias("frequency_hz"),
        D.normal(400.0, 5.0, seed, "grid.voltage", k).alias("voltage_kv"),
        (F.lit(20.0) + F.lit(15.0) * _cycle(8760) + D.normal(0.0, 3.0, seed, "grid.temperature", k)).alias("temperature_c"),
        D.uniform_between(85.0, 95.0, seed, "grid.efficiency", k).alias("efficiency_percent"),
        D.uniform_between(200.0, 400.0, seed, "grid.carbon", k).alias("carbon_intensity_g_kwh"),
    )


def mining_series(spark: SparkSession, n: int, seed: int, start: str = DEFAULT_START,
                  step: dt.timedelta = dt.timedelta(minutes=15)) -> DataFrame:
    """Equipment readings with a shift pattern, slow wear and random alerts, incidents and weather."""
    k = _i()
    shift = F.when((_i() % 8).isin(3, 4, 5), F.lit(0.3)).otherwise(F.lit(1.0))
    wear = F.lit(1.0) - F.lit(0.1) * _progress(n) + D.uniform_between(0.0, 0.05, seed, "mining.wear", k)
    tonnage = F.greatest(F.lit(0.0), F.lit(100.0) * shift * wear + D.normal(0.0, 10.0, seed, "mining.noise", k))
    x = row_range(spark, n).select(
        "id",
        _timestamps(start, step).alias("timestamp"),
        D.choice(["MINE_NORTH", "MINE_SOUTH", "MINE_EAST"], None, seed, "mining.mine", k).alias("mine_id"),
        D.choice(["TRUCK_01", "TRUCK_02", "EXCAVATOR_01", "DRILL_01"], None, seed, "mining.equipment", k).alias("equipment_id"),
        tonnage.alias("tonnage_processed"),
    )
    return x.select(
        "timestamp",
        "mine_id",
        "equipment_id",
        "tonnage_processed",
        (F.col("tonnage_processed") * D.uniform_between(2.5, 3.5, seed, "mining.energy", k)).alias("energy_consumption_kwh"),
        D.uniform_between(1.5, 4.0, seed, "mining.grade", k).alias("ore_grade_percent"),
        D.uniform_between(60.0, 90.0, seed, "mining.temperature", k).alias("equipment_temperature_c"),
        D.uniform_between(0.1, 2.0, seed, "mining.vibration", k).alias("vibration_level"),
        D.bernoulli(0.05, seed, "mining.alert", k).alias("maintenance_alert"),
        D.bernoulli(0.001, seed, "mining.incident", k).alias("safety_incidents"),
        D.choice(["clear", "rain", "wind", "storm"], [0.70, 0.20, 0.08, 0.02], seed, "mining.weather", k).alias(
            "weather_condition"
        ),
    )


def vitals_series(spark: SparkSession, n: int, seed: int, start: str = DEFAULT_START,
                  step: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Vital signs whose pulse, systolic and diastolic pressure depend on each other."""
    k = _i()
    base = row_range(spark, n).select(
        "id",
        _timestamps(start, step).alias("timestamp"),
        F.format_string("P%04d", (D.uniform(seed, "vitals.patient", k) * 100).cast("int") + 1).alias("patient_id"),
        D.choice(["MON_001", "MON_002", "MON_003"], None, seed, "vitals.device", k).alias("device_id"),
    )
    return with_vitals(base, seed, [F.col("id")]).drop("id")


def with_vitals(df: DataFrame, seed: int, key: Sequence[Column]) -> DataFrame:
    """Add the vital-sign columns to ``df``, drawn by ``key``; pulse and systolic are
    materialized in their own projections so the dependent formulas stay small."""
    burst = D.bernoulli(0.2, seed, "vitals.burst", key).cast("double")
    pulse = _clip(
        D.normal(70.0, 10.0, seed, "vitals.pulse", key) * (F.lit(1.0) + F.lit(0.3) * burst)
        + D.normal(0.0, 5.0, seed, "vitals.pulse_noise", key),
        50.0,
        180.0,
    )
    x = df.withColumn("heart_rate_bpm", pulse)
    x = x.withColumn(
        "systolic_bp_mmhg",
        F.lit(120.0) + F.lit(0.3) * (F.col("heart_rate_bpm") - F.lit(70.0)) + D.normal(0.0, 8.0, seed, "vitals.systolic", key),
    )
    return x.select(
        "*",
        (F.lit(0.67) * F.col("systolic_bp_mmhg") + D.normal(0.0, 5.0, seed, "vitals.diastolic", key)).alias("diastolic_bp_mmhg"),
        D.uniform_between(95.0, 100.0, seed, "vitals.oxygen", key).alias("oxygen_saturation_percent"),
        D.uniform_between(12.0, 20.0, seed, "vitals.respiration", key).alias("respiratory_rate_bpm"),
        D.normal(36.5, 0.5, seed, "vitals.temperature", key).alias("body_temperature_c"),
        D.choice(["rest", "light", "moderate", "high"], [0.60, 0.25, 0.10, 0.05], seed, "vitals.activity", key).alias(
            "activity_level"
        ),
        D.bernoulli(0.02, seed, "vitals.alert", key).alias("alert_triggered"),
        D.bernoulli(0.05, seed, "vitals.medication", key).alias("medication_administered"),
    )


def sensor_series(spark: SparkSession, n: int, seed: int, start: str = DEFAULT_START,
                  step: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Generic sensor readings: trend, daily cycle and small noise, with quality and status."""
    k = _i()
    value = F.lit(100.0) + F.lit(20.0) * _progress(n) + F.lit(10.0) * _cycle(24) + D.normal(0.0, 0.1, seed, "sensor.noise", k)
    return generate_table(
        spark,
        n,
        [
            ("timestamp", _timestamps(start, step)),
            ("sensor_id", D.choice(["SENSOR_A", "SENSOR_B", "SENSOR_C"], None, seed, "sensor.id", k)),
            ("value", value),
            ("quality", D.choice(["good", "fair", "poor"], [0.80, 0.15, 0.05], seed, "sensor.quality", k)),
            ("status", D.choice(["online", "offline"], [0.95, 0.05], seed, "sensor.status", k)),
        ],
    )


MINE_BOX = ((-26.0, -23.0), (115.0, 120.0))
FACILITY_BOX = ((32.0, 42.0), (-125.0, -114.0))
WORLD_BOX = ((-90.0, 90.0), (-180.0, 180.0))


def clustered_sites(spark: SparkSession, n: int, seed: int, box=MINE_BOX) -> DataFrame:
    """Mine sites scattered around k = max(1, n // 20) random centres inside a box.

    Site i belongs to centre i mod k; the centre is drawn from the hash of its
    number, so every site computes its centre on its own with no join.
    """
    (lat0, lat1), (lon0, lon1) = box
    k = _i()
    centre = _i() % F.lit(max(1, n // 20))
    lat = _clip(D.uniform_between(lat0, lat1, seed, "sites.centre_lat", centre) + D.normal(0.0, 0.1, seed, "sites.lat", k), lat0, lat1)
    lon = _clip(D.uniform_between(lon0, lon1, seed, "sites.centre_lon", centre) + D.normal(0.0, 0.1, seed, "sites.lon", k), lon0, lon1)
    return generate_table(
        spark,
        n,
        [
            ("site_id", _padded("MINE_", 3)),
            ("latitude", lat),
            ("longitude", lon),
            ("elevation_m", D.uniform_between(200.0, 800.0, seed, "sites.elevation", k)),
            ("site_type", D.choice(["open_pit", "underground", "processing"], [0.6, 0.3, 0.1], seed, "sites.type", k)),
            ("production_capacity_tpd", D.uniform_between(10000.0, 100000.0, seed, "sites.capacity", k)),
            ("ore_type", D.choice(["iron_ore", "gold", "copper", "coal"], [0.4, 0.2, 0.2, 0.2], seed, "sites.ore", k)),
            ("operational_status", D.choice(["active", "maintenance", "planned"], [0.80, 0.15, 0.05], seed, "sites.status", k)),
            ("environmental_zone", D.choice(["arid", "semi_arid", "temperate"], [0.6, 0.3, 0.1], seed, "sites.zone", k)),
            ("nearest_town_km", D.uniform_between(5.0, 200.0, seed, "sites.town", k)),
            ("rail_access", D.uniform(seed, "sites.rail", k) < F.lit(0.7)),
            ("water_source", D.choice(["bore", "river", "recycled"], [0.6, 0.2, 0.2], seed, "sites.water", k)),
        ],
    )


# Facility types: share of facilities and capacity range in MW.
FACILITY_TYPES = (
    ("solar", 0.4, 1.0, 500.0),
    ("wind", 0.3, 10.0, 300.0),
    ("hydro", 0.1, 50.0, 2000.0),
    ("grid_station", 0.2, 100.0, 1000.0),
)


def facilities(spark: SparkSession, n: int, seed: int, box=FACILITY_BOX) -> DataFrame:
    """Power facilities at uniform points in a box; capacity range depends on the type."""
    (lat0, lat1), (lon0, lon1) = box
    k = _i()
    names = [t[0] for t in FACILITY_TYPES]
    kind = D.choice(names, [t[1] for t in FACILITY_TYPES], seed, "facility.type", k)
    u = D.uniform(seed, "facility.capacity", k)
    cap = None
    for name, _, lo, hi in FACILITY_TYPES:
        v = F.lit(lo) + F.lit(hi - lo) * u
        cap = F.when(F.col("facility_type") == name, v) if cap is None else cap.when(F.col("facility_type") == name, v)
    base = row_range(spark, n).select(
        "id",
        _padded("PWR_", 3).alias("facility_id"),
        D.uniform_between(lat0, lat1, seed, "facility.lat", k).alias("latitude"),
        D.uniform_between(lon0, lon1, seed, "facility.lon", k).alias("longitude"),
        kind.alias("facility_type"),
    )
    x = base.withColumn("capacity_mw", cap)
    return x.select(
        "facility_id",
        "latitude",
        "longitude",
        "facility_type",
        "capacity_mw",
        (F.lit(2000) + F.floor(D.uniform(seed, "facility.year", k) * 24)).cast("bigint").alias("commissioning_year"),
        D.choice(["transmission", "distribution"], [0.3, 0.7], seed, "facility.grid", k).alias("grid_connection"),
        D.uniform_between(1.0, 10.0, seed, "facility.impact", k).alias("environmental_impact_score"),
        (F.col("capacity_mw") * D.uniform_between(0.5, 2.0, seed, "facility.land", k)).alias("land_use_hectares"),
        (F.col("capacity_mw") * D.uniform_between(2.0, 4.0, seed, "facility.generation", k)).alias("annual_generation_gwh"),
        (F.col("capacity_mw") * D.uniform_between(1000.0, 3000.0, seed, "facility.carbon", k)).alias("carbon_offset_tonnes_year"),
        D.choice(["road", "helicopter", "boat"], [0.80, 0.15, 0.05], seed, "facility.access", k).alias("maintenance_access"),
    )


def points(spark: SparkSession, n: int, seed: int, box=WORLD_BOX) -> DataFrame:
    """Uniform points in a latitude-longitude box (uniform in degrees, not in area)."""
    (lat0, lat1), (lon0, lon1) = box
    k = _i()
    return generate_table(
        spark,
        n,
        [
            ("location_id", _padded("LOC_", 4)),
            ("latitude", D.uniform_between(lat0, lat1, seed, "points.lat", k)),
            ("longitude", D.uniform_between(lon0, lon1, seed, "points.lon", k)),
            ("elevation", D.uniform_between(0.0, 1000.0, seed, "points.elevation", k)),
            ("category", D.choice(["urban", "rural", "industrial"], [0.5, 0.3, 0.2], seed, "points.category", k)),
        ],
    )


# Diagnosis mix by age band when neither hidden condition is present:
# (upper age bound, labels, shares).
DIAGNOSIS_BY_AGE = (
    (18, ("healthy", "asthma", "adhd", "allergies"), (0.70, 0.15, 0.10, 0.05)),
    (40, ("healthy", "anxiety", "depression", "back_pain", "migraine"), (0.50, 0.20, 0.15, 0.10, 0.05)),
    (65, ("healthy", "hypertension", "arthritis", "depression", "back_pain", "diabetes"), (0.30, 0.25, 0.15, 0.10, 0.10, 0.10)),
    (None, ("hypertension", "arthritis", "diabetes", "heart_disease", "osteoporosis"), (0.30, 0.25, 0.20, 0.15, 0.10)),
)


def patients(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """Patient records whose pressures, glucose, medications, visits and diagnosis depend
    on age and two hidden conditions (diabetes d, hypertension h)."""
    k = _i()
    age = F.floor(_clip(D.gamma_shape2(20.0, seed, "patients.age", k), 0.0, 100.0)).cast("bigint")
    base = row_range(spark, n).select("id", _padded("PT_", 6).alias("patient_id"), age.alias("age"))
    a = F.col("age").cast("double")
    x = base.select(
        "*",
        (D.uniform(seed, "patients.diabetes", k) < F.least(F.lit(0.3), F.lit(0.003) * a)).alias("_d"),
        (D.uniform(seed, "patients.hypertension", k) < F.least(F.lit(0.5), F.lit(0.005) * a)).alias("_h"),
    )
    h = F.col("_h").cast("double")
    u_dx = D.uniform(seed, "patients.diagnosis", k)
    by_age = None
    for bound, labels, shares in DIAGNOSIS_BY_AGE:
        pick = D.choice_from_uniform(u_dx, list(labels), list(shares))
        if bound is None:
            by_age = by_age.otherwise(pick)
        else:
            cond = F.col("age") < F.lit(bound)
            by_age = F.when(cond, pick) if by_age is None else by_age.when(cond, pick)
    diagnosis = (
        F.when(F.col("_d") & F.col("_h"), F.lit("diabetes_with_hypertension"))
        .when(F.col("_d"), F.lit("type_2_diabetes"))
        .when(F.col("_h"), F.lit("essential_hypertension"))
        .otherwise(by_age)
    )
    glucose = F.when(
        F.col("_d"), D.uniform_between(140.0, 250.0, seed, "patients.glucose_d", k)
    ).otherwise(D.uniform_between(70.0, 120.0, seed, "patients.glucose", k))
    return x.select(
        "patient_id",
        "age",
        D.choice(["M", "F"], [0.49, 0.51], seed, "patients.gender", k).alias("gender"),
        F.round(_clip(D.normal(26.0, 5.0, seed, "patients.bmi", k), 15.0, 50.0), 1).alias("bmi"),
        F.greatest(F.lit(80), F.floor(F.lit(110.0) + F.lit(0.5) * a + D.normal(0.0, 10.0, seed, "patients.systolic", k) + F.lit(20.0) * h)).cast("bigint").alias("systolic_bp"),
        F.greatest(F.lit(50), F.floor(F.lit(70.0) + F.lit(0.3) * a + D.normal(0.0, 8.0, seed, "patients.diastolic", k) + F.lit(10.0) * h)).cast("bigint").alias("diastolic_bp"),
        F.floor(D.normal(72.0, 12.0, seed, "patients.heart_rate", k)).cast("bigint").alias("heart_rate"),
        F.floor(glucose).cast("bigint").alias("glucose_mg_dl"),
        F.floor(D.normal(200.0, 40.0, seed, "patients.cholesterol", k)).cast("bigint").alias("cholesterol_mg_dl"),
        F.round(D.normal(14.0, 2.0, seed, "patients.hemoglobin", k), 1).alias("hemoglobin_g_dl"),
        D.choice(["never", "former", "current"], [0.60, 0.25, 0.15], seed, "patients.smoking", k).alias("smoking_status"),
        D.choice(["none", "moderate", "heavy"], [0.4, 0.5, 0.1], seed, "patients.alcohol", k).alias("alcohol_use"),
        D.choice(["none", "weekly", "daily"], [0.3, 0.5, 0.2], seed, "patients.exercise", k).alias("exercise_frequency"),
        diagnosis.alias("primary_diagnosis"),
        D.poisson_small(F.floor(a / 20), 5, seed, "patients.medications", k).alias("medication_count"),
        D.poisson_small(F.greatest(F.lit(1), F.floor(a / 30)), 5, seed, "patients.visits", k).alias("hospital_visits_year"),
        D.choice(["private", "medicare", "medicaid", "uninsured"], [0.50, 0.30, 0.15, 0.05], seed, "patients.insurance", k).alias(
            "insurance_type"
        ),
        D.choice(["spouse", "child", "parent", "sibling"], [0.4, 0.3, 0.2, 0.1], seed, "patients.contact", k).alias(
            "emergency_contact"
        ),
    )


def patient_monitoring(patients_df: DataFrame, seed: int = 42, hours: int = 24, start: str = DEFAULT_START,
                       step: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Readings every ``step`` for ``hours`` for every distinct patient id, keyed by patient.

    Each patient's readings are produced by exploding an index sequence in
    the task that holds the patient, so no join or shuffle beyond the
    distinct is needed. Ids are few beside their readings, so the tasks are
    as many as the readings need.
    """
    per_hour = int(dt.timedelta(hours=1) / step)
    steps = hours * per_hour
    micros = int(step / dt.timedelta(microseconds=1))
    parts = max(patients_df.sparkSession.sparkContext.defaultParallelism, math.ceil(patients_df.count() * steps / ROWS_PER_PARTITION))
    ids = patients_df.select("patient_id").repartition(parts, "patient_id").distinct()
    x = ids.select("patient_id", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("_j"))
    key = [F.col("patient_id"), F.col("_j")]
    x = x.select(
        "patient_id",
        "_j",
        F.timestamp_add("MICROSECOND", F.col("_j").cast("bigint") * F.lit(micros), F.lit(start).cast("timestamp_ntz")).alias("timestamp"),
        D.choice(["MON_001", "MON_002", "MON_003"], None, seed, "monitor.device", key).alias("device_id"),
    )
    return with_vitals(x, seed, key).drop("_j")
