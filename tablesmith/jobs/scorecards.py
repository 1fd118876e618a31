"""Jobs over stored evaluation runs: grades, advice and per-dataset rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesmith.operators import scores as sc
from tablesmith.sources.tables import read_table


def grade_runs(spark: SparkSession, root: str) -> DataFrame:
    """Weighted overall score and letter grade of every stored run."""
    return sc.grade_runs(read_table(spark, root, "evaluation_runs"))


def recommend(spark: SparkSession, root: str) -> DataFrame:
    """Advice codes and a verdict for every stored run."""
    return sc.recommend(read_table(spark, root, "evaluation_runs"))


def rank_stored_runs(spark: SparkSession, root: str) -> DataFrame:
    """Best run, mean score and counts above 70 and 80 per dataset."""
    return sc.rank_stored_runs(read_table(spark, root, "evaluation_runs"))


def marketplace_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every downloadable dataset with its size and best quality grade."""
    return sc.listings(read_table(spark, root, "dataset_catalog"), read_table(spark, root, "evaluation_runs"))
