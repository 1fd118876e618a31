"""Export, publish and search jobs over the stored tables. Each writing job uses a
fresh folder under the shared output root and returns what it wrote, read back."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.jobs.privacy import PRODUCTION_COLUMNS
from tablesmith.operators import privacy as pv
from tablesmith.operators.evaluate import CANDIDATE, statistical_scores
from tablesmith.sources import catalog as cat
from tablesmith.sources import files
from tablesmith.sources.tables import new_output_dir, read_table, write_and_read

PUBLISHED_AT = dt.datetime(2026, 1, 15, 9, 30, 0)


def export_csv(spark: SparkSession, root: str) -> DataFrame:
    """The dataset catalog written as CSV and read back with its own schema."""
    df = read_table(spark, root, "dataset_catalog")
    path = files.write_csv(df, os.path.join(new_output_dir(spark, "export_csv"), "dataset_catalog"))
    return files.read_csv(spark, path, df.schema)


def export_json(spark: SparkSession, root: str) -> DataFrame:
    """Evaluation runs written as JSON records with a metadata record, records read back."""
    df = read_table(spark, root, "evaluation_runs")
    path = os.path.join(new_output_dir(spark, "export_json"), "evaluation_runs")
    files.write_json(df, path)
    return files.read_json_records(spark, path, df.schema)


def export_sql_dump(spark: SparkSession, root: str) -> DataFrame:
    """The dataset catalog as one CREATE TABLE and one INSERT per row."""
    df = read_table(spark, root, "dataset_catalog")
    path = os.path.join(new_output_dir(spark, "export_sql_dump"), "synthetic_data")
    return files.sql_dump(df, "synthetic_data", path)


def publish_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The candidate table published under a time-stamped name, with its catalog entry."""
    df = read_table(spark, root, "synthetic_production")
    store = new_output_dir(spark, "publish_dataset")
    return cat.publish_dataset(df, store, "synthetic_production.csv", "", "analyst", PUBLISHED_AT)


def search_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Catalog entries matching 'ore', newest first, at most 50."""
    return cat.search_datasets(read_table(spark, root, "dataset_catalog"), "ore", 50)


def publish_best_candidate(spark: SparkSession, root: str) -> DataFrame:
    """The candidate that looks most like the real table once copied rows are gone, published without them."""
    real, store = read_table(spark, root, "mine_production"), new_output_dir(spark, "publish_best_candidate")
    cleaned = pv.drop_copied_records(real, read_table(spark, root, "synthetic_production"), PRODUCTION_COLUMNS)
    cleaned = write_and_read(cleaned.select(CANDIDATE, *PRODUCTION_COLUMNS), os.path.join(store, "cleaned"))
    best = statistical_scores(real, cleaned).orderBy(F.desc("statistical"), CANDIDATE).select(CANDIDATE).first()
    rows = cleaned.where(F.col(CANDIDATE) == (best[0] if best else None))
    entry = cat.publish_dataset(rows, store, "best_candidate.parquet", "Best synthetic candidate without copied rows", "analyst", PUBLISHED_AT)
    return cat.read_dataset(spark, store, entry.first()["name"])
