"""Scorecards: weights, grade cut-offs on the unrounded score, advice and rankings."""

from __future__ import annotations

import datetime as dt

from tablesmith.operators import scores as sc

SCHEMA = (
    "run_id bigint, dataset_id bigint, candidate string, statistical_score double, utility_score double, "
    "privacy_score double, correlation_similarity double, evaluated_at timestamp_ntz"
)


def _runs(spark, rows):
    t = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(*r, t + dt.timedelta(hours=i)) for i, r in enumerate(rows)], SCHEMA)


def test_grades_use_unrounded_score(spark):
    runs = _runs(spark, [
        (1, 1, "a", 89.999, 89.999, 89.999, 0.9),
        (2, 1, "b", 90.0, 90.0, 90.0, 0.9),
        (3, 1, "c", 100.0, -50.0, None, 0.9),
        (3, 1, "c", 100.0, -50.0, None, 0.9),
    ])
    got = {r["run_id"]: (r["overall_score"], r["grade"]) for r in sc.grade_runs(runs).collect()}
    assert got[1] == (90.0, "A") and got[2] == (90.0, "A+") and got[3] == (20.0, "F")
    assert len(got) == 3


def test_advice_and_verdicts(spark):
    runs = _runs(spark, [(1, 1, "a", 69.0, None, 50.0, float("nan")), (2, 1, "b", 95.0, 95.0, 95.0, 0.95)])
    got = {(r["run_id"], r["code"]) for r in sc.recommend(runs).collect()}
    assert {(1, "improve_statistical"), (1, "improve_utility"), (1, "insufficient")} <= got
    assert (1, "improve_privacy") not in got and (1, "preserve_correlations") not in got
    assert (2, "excellent") in got and len([g for g in got if g[0] == 2]) == 1


def test_rank_stored_runs_tie_breaks(spark):
    runs = _runs(spark, [(5, 7, "x", 80.0, 80.0, 80.0, 1.0), (4, 7, "y", 80.0, 80.0, 80.0, 1.0), (6, 7, "z", 10.0, 10.0, 10.0, 1.0)])
    r = sc.rank_stored_runs(runs).first()
    assert r["best_run_id"] == 5 and r["runs"] == 3 and r["runs_above_80"] == 2 and r["runs_above_70"] == 2
