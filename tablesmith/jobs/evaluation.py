"""Scoring jobs over the production tables: the real ``mine_production`` against the
candidates stored in ``synthetic_production`` (one candidate per ``candidate_id``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators import evaluate as ev
from tablesmith.sources.tables import read_table


def production_pair(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "mine_production"), read_table(spark, root, "synthetic_production")


def ks_test(spark: SparkSession, root: str) -> DataFrame:
    """Exact two-sample KS statistic and p-value per candidate and numeric column."""
    real, syn = production_pair(spark, root)
    return ev.ks_test(real, syn)


def approx_ks_test(spark: SparkSession, root: str) -> DataFrame:
    """KS distance from quantile sketches, for tables too large to sort."""
    real, syn = production_pair(spark, root)
    return ev.approx_ks_test(real, syn)


def correlation_matrices(spark: SparkSession, root: str) -> DataFrame:
    """Pearson matrices of the real table and of every candidate."""
    real, syn = production_pair(spark, root)
    return ev.correlation_matrices(real, syn)


def correlation_similarity(spark: SparkSession, root: str) -> DataFrame:
    """How well each candidate keeps the real correlation structure."""
    real, syn = production_pair(spark, root)
    return ev.correlation_similarity(real, syn)


def numeric_drift(spark: SparkSession, root: str) -> DataFrame:
    """Mean, deviation and median shift per candidate and numeric column."""
    real, syn = production_pair(spark, root)
    return ev.numeric_drift(real, syn)


def categorical_drift(spark: SparkSession, root: str) -> DataFrame:
    """Category distribution shift per candidate and non-numeric column."""
    real, syn = production_pair(spark, root)
    return ev.categorical_drift(real, syn)


def quick_score(spark: SparkSession, root: str) -> DataFrame:
    """Statistical similarity score and grade per candidate."""
    real, syn = production_pair(spark, root)
    return ev.quick_score(real, syn)


def rank_candidates_quick(spark: SparkSession, root: str) -> DataFrame:
    """Candidates ranked by statistical similarity, best marked."""
    real, syn = production_pair(spark, root)
    return ev.rank_quick(real, syn)


def drift_by_mine(spark: SparkSession, root: str) -> DataFrame:
    """Tonnage and energy means per mine, real against each candidate."""
    real, syn = production_pair(spark, root)
    return ev.drift_by_group(real, syn, "mine_id", ["tonnage", "energy_used"])


def null_rate_drift(spark: SparkSession, root: str) -> DataFrame:
    """Missing-value share per column, production against each candidate."""
    real, syn = production_pair(spark, root)
    return ev.null_rate_drift(real, syn)


def ks_by_mine(spark: SparkSession, root: str) -> DataFrame:
    """KS statistic per candidate, mine and measure, to show which sites a candidate misrepresents.

    Mine ids compare in upper case and without surrounding spaces.
    """
    real, syn = (df.withColumn("mine_id", F.upper(F.trim("mine_id"))) for df in production_pair(spark, root))
    return ev.ks_by_group(real, syn, "mine_id")
