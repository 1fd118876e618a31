"""Profiling and preparation jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators import prepare as pr
from tablesmith.operators import profile as pf
from tablesmith.operators.evaluate import CANDIDATE
from tablesmith.sources.tables import CONTENT_COL, COPY_COL, number_rows, read_table

SEED = 42
ROW_KEY = [CONTENT_COL, COPY_COL]
ARRIVAL_ORDER = ["received_at", "reading_id"]


def infer_schema(spark: SparkSession, root: str) -> DataFrame:
    """Semantic type, nullability, range and category list per patient-record column."""
    return pf.infer_schema(read_table(spark, root, "patient_records"))


def column_summary(spark: SparkSession, root: str) -> DataFrame:
    """Type, counts and first arrival's value per telemetry column."""
    return pf.column_summary(read_table(spark, root, "equipment_telemetry"), ARRIVAL_ORDER)


def table_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts, types and a five-row preview of the telemetry."""
    return pf.table_summary(read_table(spark, root, "equipment_telemetry"), ARRIVAL_ORDER)


def upload_profile_preview(spark: SparkSession, root: str) -> DataFrame:
    """Inferred schema of patient records with the table facts on every row."""
    df = read_table(spark, root, "patient_records")
    schema = pf.infer_schema(df)
    facts = pf.table_summary(df, ["registered_at", "patient_id"])
    row = facts.first()
    return schema.select(
        "*",
        F.lit(row["row_count"]).cast("bigint").alias("row_count"),
        F.lit(row["column_count"]).cast("bigint").alias("column_count"),
        F.array(*[F.lit(p) for p in row["preview"]]).cast("array<string>").alias("preview"),
    )


def detect_table_kind(spark: SparkSession, root: str) -> DataFrame:
    """Time series, geospatial or tabular for five stored tables."""
    tables = {
        "equipment_telemetry": (read_table(spark, root, "equipment_telemetry"), ARRIVAL_ORDER),
        "vital_signs": (read_table(spark, root, "vital_signs"), ARRIVAL_ORDER),
        "mine_sites": (read_table(spark, root, "mine_sites"), None),
        "power_facilities": (read_table(spark, root, "power_facilities"), None),
        "dataset_catalog": (read_table(spark, root, "dataset_catalog"), ["dataset_id"]),
    }
    return pf.detect_table_kind(tables)


def approx_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-pass sketch profile of every telemetry column."""
    return pf.approx_column_profile(read_table(spark, root, "equipment_telemetry"))


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Vital-sign readings with no missing value."""
    return pr.drop_incomplete(read_table(spark, root, "vital_signs"))


def sample_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exactly 100,000 telemetry rows (or all), seeded and partition-independent."""
    df = number_rows(read_table(spark, root, "equipment_telemetry"))
    return pr.sample_exact(df, 100_000, ROW_KEY, SEED).drop(CONTENT_COL, COPY_COL)


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Patient records split 70/30 into train and test."""
    df = number_rows(read_table(spark, root, "patient_records"))
    return pr.holdout_split(df, ROW_KEY, 0.3, SEED).drop(CONTENT_COL, COPY_COL)


def balanced_union(spark: SparkSession, root: str) -> DataFrame:
    """Production rows and candidate copula_a rows cut to equal size and labelled."""
    real = number_rows(read_table(spark, root, "mine_production"))
    candidate = read_table(spark, root, "synthetic_production").where(F.col(CANDIDATE) == "copula_a").drop(CANDIDATE)
    return pr.balanced_union(real, number_rows(candidate), ROW_KEY, ROW_KEY, SEED).drop(CONTENT_COL, COPY_COL)


def encode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Shared integer codes for the text columns of production and candidate tables."""
    real = read_table(spark, root, "mine_production")
    syn = read_table(spark, root, "synthetic_production")
    return pr.encode_labels(real, syn)


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Production and candidate rows scaled by the production table's moments."""
    real = read_table(spark, root, "mine_production")
    syn = read_table(spark, root, "synthetic_production")
    out = pr.standardize(real, syn, CANDIDATE, keep=["mine_id", "date"])
    cols = ["side", CANDIDATE, "mine_id", "date", "tonnage", "energy_used", "ore_grade", "equipment_hours", "maintenance_cost"]
    return out.select(*cols)
