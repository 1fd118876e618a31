"""Seeded row repairs. Each is one projection: no shuffle, no row dropped.

Draws are keyed by the caller's row key (see ``tablesmith.functions.draws``),
so the same seed and input give the same output on any partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.functions.columns import is_floating
from tablesmith.functions.draws import uniform_between


def _present(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    ok = c.isNotNull()
    if is_floating(df, name):
        ok = ok & ~F.isnan(c)
    return ok


def repair_ratio(
    df: DataFrame, num: str, den: str, key: Sequence[Column], seed: int, band: tuple[float, float] = (2.5, 3.5)
) -> DataFrame:
    """num = den x U(band) on every row with den > 0, valid rows included; other rows keep num."""
    eligible = _present(df, den) & (F.col(den) > 0)
    u = uniform_between(band[0], band[1], seed, f"repair_ratio.{num}", key)
    return df.withColumn(num, F.when(eligible, F.col(den) * u).otherwise(F.col(num)))


def repair_greater(
    df: DataFrame, a: str, b: str, key: Sequence[Column], seed: int, gap: tuple[float, float] = (10.0, 30.0)
) -> DataFrame:
    """Where both are present and a <= b, a = b + U(gap); rows with a missing value are untouched."""
    cond = _present(df, a) & _present(df, b) & (F.col(a) <= F.col(b))
    g = uniform_between(gap[0], gap[1], seed, f"repair_greater.{a}", key)
    return df.withColumn(a, F.when(cond, F.col(b) + g).otherwise(F.col(a)))


def repair_cap(
    df: DataFrame, a: str, cap: str, key: Sequence[Column], seed: int, share: tuple[float, float] = (0.7, 0.95)
) -> DataFrame:
    """Where both are present and a > cap, a = cap x U(share); other rows are untouched."""
    cond = _present(df, a) & _present(df, cap) & (F.col(a) > F.col(cap))
    s = uniform_between(share[0], share[1], seed, f"repair_cap.{a}", key)
    return df.withColumn(a, F.when(cond, F.col(cap) * s).otherwise(F.col(a)))


@dataclass(frozen=True)
class Repair:
    """A repair attached to a rule: kind is ratio, greater or cap."""

    kind: str
    column: str
    other: str
    lo: float
    hi: float

    def apply(self, df: DataFrame, key: Sequence[Column], seed: int) -> DataFrame:
        if self.column not in df.columns or self.other not in df.columns:
            return df
        if self.kind == "ratio":
            return repair_ratio(df, self.column, self.other, key, seed, (self.lo, self.hi))
        if self.kind == "greater":
            return repair_greater(df, self.column, self.other, key, seed, (self.lo, self.hi))
        if self.kind == "cap":
            return repair_cap(df, self.column, self.other, key, seed, (self.lo, self.hi))
        raise ValueError(f"unknown repair: {self.kind}")


def apply_repairs(df: DataFrame, rules, key: Sequence[Column], seed: int) -> DataFrame:
    """Apply the repairs of ``rules`` in list order, each seeing the previous output.

    Rules without a repair change nothing. The result is a chain of
    projections, so it costs no shuffle and drops no row.
    """
    for r in rules:
        if getattr(r, "repair", None) is not None:
            df = r.repair.apply(df, key, seed)
    return df
