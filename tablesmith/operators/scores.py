"""Scorecards: weighted overall scores, grades, advice codes and per-dataset run rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.functions.stats import grade, overall_score


def _nan_safe(score: Column) -> Column:
    """NaN compares greater than every number in Spark; treat it as failing every cut-off."""
    return F.when(~F.isnan(score), score)


def scorecard_grade(score: Column) -> Column:
    return grade(_nan_safe(score))


def grade_runs(runs: DataFrame, key: str = "run_id") -> DataFrame:
    """Overall score (rounded to two places) and grade (from the unrounded score) per run."""
    one = runs.dropDuplicates([key])
    overall = overall_score(F.col("statistical_score"), F.col("utility_score"), F.col("privacy_score"))
    return one.select(
        key,
        "dataset_id",
        "candidate",
        F.round(overall, 2).alias("overall_score"),
        scorecard_grade(overall).alias("grade"),
    )


# Advice codes: (code, score column, threshold below which the advice applies).
ADVICE_RULES = (
    ("improve_statistical", "statistical_score", 70.0),
    ("improve_utility", "utility_score", 60.0),
    ("improve_privacy", "privacy_score", 50.0),
    ("preserve_correlations", "correlation_similarity", 0.7),
)

# Verdicts by lower bound of the overall score.
VERDICTS = ((80.0, "excellent"), (70.0, "good"), (50.0, "acceptable"))


def recommend(runs: DataFrame, key: str = "run_id") -> DataFrame:
    """Advice codes and one verdict per run: (run_id, kind, code).

    A null score counts as 0; a NaN score gives no advice, as comparisons
    with NaN are false.
    """
    one = runs.dropDuplicates([key])
    advice = []
    for code, col, bound in ADVICE_RULES:
        v = F.coalesce(F.col(col), F.lit(0.0))
        cond = ~F.isnan(v) & (v < F.lit(bound))
        advice.append(F.when(cond, F.struct(F.lit("advice").alias("kind"), F.lit(code).alias("code"))))
    overall = _nan_safe(overall_score(F.col("statistical_score"), F.col("utility_score"), F.col("privacy_score")))
    verdict = None
    for bound, name in VERDICTS:
        cond = overall >= F.lit(bound)
        verdict = F.when(cond, F.lit(name)) if verdict is None else verdict.when(cond, F.lit(name))
    verdict = verdict.otherwise(F.lit("insufficient"))
    items = F.array_compact(
        F.array(*advice, F.struct(F.lit("verdict").alias("kind"), verdict.alias("code")))
    )
    return one.select(key, F.inline(items))


def rank_stored_runs(runs: DataFrame, key: str = "run_id") -> DataFrame:
    """Per dataset: runs, best run (highest overall, then earliest, then smallest id), its
    overall, the mean overall and counts of runs at or above 70 and 80."""
    one = runs.dropDuplicates([key])
    overall = overall_score(F.col("statistical_score"), F.col("utility_score"), F.col("privacy_score"))
    x = one.withColumn("_overall", overall)
    order = F.struct(-F.col("_overall"), F.col("evaluated_at"), F.col(key))
    best = F.min_by(F.struct(F.col(key).alias("id"), F.col("candidate").alias("candidate"), F.col("_overall").alias("o")), order)
    agg = x.groupBy("dataset_id").agg(
        F.count_distinct(F.col(key)).cast("bigint").alias("runs"),
        best.alias("_best"),
        F.avg("_overall").alias("_avg"),
        F.sum(F.when(F.col("_overall") >= 70, 1).otherwise(0)).cast("bigint").alias("runs_above_70"),
        F.sum(F.when(F.col("_overall") >= 80, 1).otherwise(0)).cast("bigint").alias("runs_above_80"),
    )
    return agg.select(
        "dataset_id",
        "runs",
        F.col("_best.id").alias("best_run_id"),
        F.col("_best.candidate").alias("best_candidate"),
        F.round("_best.o", 2).alias("best_overall"),
        F.round("_avg", 2).alias("average_overall"),
        "runs_above_70",
        "runs_above_80",
    )


def listings(catalog: DataFrame, runs: DataFrame) -> DataFrame:
    """Each downloadable dataset with its size and the best overall score and grade of its runs.

    Downloadable are entries whose name ends with '.csv' and does not start with 'tmp_'. A
    missing component counts as 0. An entry without runs stays, with no score.
    """
    parts = [F.nanvl(c, F.lit(0.0)) for c in ("statistical_score", "utility_score", "privacy_score")]
    best = runs.dropDuplicates(["run_id"]).groupBy("dataset_id").agg(F.count("*").alias("runs"), F.max(overall_score(*parts)).alias("best"))
    found = catalog.where(F.col("name").endswith(".csv") & ~F.col("name").startswith("tmp_")).join(best, "dataset_id", "left")
    return found.select(
        "dataset_id", "name", "size_bytes", "created_at",
        F.coalesce("runs", F.lit(0)).alias("runs"),
        F.round("best", 2).alias("best_overall"),
        F.when(F.col("best").isNotNull(), scorecard_grade(F.col("best"))).alias("grade"),
    )
