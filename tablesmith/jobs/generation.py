"""Generation jobs: synthetic test tables sized by the stored tables they stand in for.

Each job counts its source table (every row) and generates that many rows,
so the work grows with the data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tablesmith.operators import generate as G
from tablesmith.sources.tables import new_output_dir, read_table, write_and_read

SEED = 42


def _rows(spark: SparkSession, root: str, table: str) -> int:
    return read_table(spark, root, table).count()


def generate_grid_series(spark: SparkSession, root: str) -> DataFrame:
    """Hourly power-grid readings, one per station_output row."""
    return G.grid_series(spark, _rows(spark, root, "station_output"), SEED)


def generate_mining_series(spark: SparkSession, root: str) -> DataFrame:
    """15-minute equipment readings, one per telemetry row."""
    return G.mining_series(spark, _rows(spark, root, "equipment_telemetry"), SEED)


def generate_vitals_series(spark: SparkSession, root: str) -> DataFrame:
    """5-minute vital signs, one per vital_signs row."""
    return G.vitals_series(spark, _rows(spark, root, "vital_signs"), SEED)


def generate_sensor_series(spark: SparkSession, root: str) -> DataFrame:
    """Hourly generic sensor readings, one per telemetry row."""
    return G.sensor_series(spark, _rows(spark, root, "equipment_telemetry"), SEED)


def generate_clustered_sites(spark: SparkSession, root: str) -> DataFrame:
    """Clustered mine sites, one per mine_sites row."""
    return G.clustered_sites(spark, _rows(spark, root, "mine_sites"), SEED)


def generate_facilities(spark: SparkSession, root: str) -> DataFrame:
    """Power facilities, one per power_facilities row."""
    return G.facilities(spark, _rows(spark, root, "power_facilities"), SEED)


def generate_points(spark: SparkSession, root: str) -> DataFrame:
    """Uniform world points, one per mine_sites row."""
    return G.points(spark, _rows(spark, root, "mine_sites"), SEED)


def generate_patients(spark: SparkSession, root: str) -> DataFrame:
    """Patient records, one per patient_records row."""
    return G.patients(spark, _rows(spark, root, "patient_records"), SEED)


def generate_patient_monitoring(spark: SparkSession, root: str) -> DataFrame:
    """A day of 5-minute readings for every distinct patient id of patient_records."""
    return G.patient_monitoring(read_table(spark, root, "patient_records"), SEED)


#: Generators by kind and industry; None is for industries without one of their own.
GENERATORS = {
    "timeseries": {"energy": ("generate_grid_series", G.grid_series), "mining": ("generate_mining_series", G.mining_series), "healthcare": ("generate_vitals_series", G.vitals_series), None: ("generate_sensor_series", G.sensor_series)},
    "geospatial": {"mining": ("generate_clustered_sites", G.clustered_sites), "energy": ("generate_facilities", G.facilities), None: ("generate_points", G.points)},
}
INDUSTRIES = ["energy", "mining", "healthcare", "logistics", "Mining"]


def generate_by_industry(spark: SparkSession, root: str) -> DataFrame:
    """A series and a site table for each industry, as long as the production table, and which generator made it."""
    n, out = _rows(spark, root, "mine_production"), new_output_dir(spark, "generate_by_industry")
    made = []
    for kind, generators in GENERATORS.items():
        for k, industry in enumerate(INDUSTRIES):
            name, generator = generators.get(industry, generators[None])
            table = write_and_read(generator(spark, n, SEED), os.path.join(out, f"{kind}-{k}-{industry}"))
            made.append((industry, kind, name, table.count(), table.columns))
    return spark.createDataFrame(made, "industry string, kind string, generator string, row_count bigint, column_names array<string>")
