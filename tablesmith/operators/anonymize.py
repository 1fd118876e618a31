"""Coarsen identifying values just as far as groups of k rows need.

Fixed bands are too wide where people are many and too narrow where they are few. Here a group
is halved at its median, again and again, while both halves keep k rows, so bands follow the
data. Groups that are too small before any halving give up one category after another.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.sources.tables import ensure_checkpoint_dir

#: Stands for every value of a category that had to be given up.
ANY = "*"


def fixed_groups(df: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """The rows whose values in ``columns`` at least k rows share; a null equals another null."""
    large = df.groupBy(*columns).count().where(F.col("count") >= k).select(*_keys(columns))
    return df.join(large, _same(columns), "left_semi")


def _keys(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).alias(f"_key_{c}") for c in columns]


def _same(columns: Sequence[str]) -> Column:
    """Whether the columns equal those that ``_keys`` named, null for null."""
    return reduce(lambda x, y: x & y, (F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in columns))


def _merge_small(cells: DataFrame, categories: Sequence[str], patterns: Sequence[str], k: int) -> DataFrame:
    """Give up categories from the last on, where a group has fewer than k rows; what stays too small is left out."""
    done = None
    for kept in range(len(categories), -1, -1):
        group = [*(f"_group_{c}" for c in categories), *patterns]
        sizes = cells.groupBy(*group).agg(F.sum("rows").alias("total")).select(*_keys(group), "total")
        cells = cells.join(sizes, _same(group)).select(*cells.columns, "total")
        enough = cells.where(F.col("total") >= k).drop("total")
        done = enough if done is None else done.unionByName(enough)
        cells = cells.where(F.col("total") < k).drop("total")
        if kept:
            cells = cells.withColumn(f"_group_{categories[kept - 1]}", F.lit(ANY)).checkpoint()
    return done


def adaptive_groups(df: DataFrame, categories: Sequence[str], numbers: Sequence[str], k: int) -> DataFrame:
    """``df`` in groups of at least k rows that share ``categories`` and ranges of ``numbers``.

    Each number column is replaced by ``<name>_low`` and ``<name>_high``, the range that its group
    covers, and categories, as text, become ``*`` where a group would be too small. Missing
    numbers form groups of their own. Rows that not even a group without categories can hold
    are left out. The search runs on distinct values with their numbers of rows, one pass for
    each halving.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [*categories, *numbers]
    cells = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    patterns = [f"_none_{c}" for c in numbers]
    cells = cells.select("*", *(F.col(c).cast("string").alias(f"_group_{c}") for c in categories), *(F.col(c).isNull().alias(p) for c, p in zip(numbers, patterns)))
    cells = _merge_small(cells, categories, patterns, k)
    group = [*(f"_group_{c}" for c in categories), *patterns]
    cells = cells.withColumn("node", F.xxhash64(*(F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in group))).checkpoint()
    spans = cells.agg(F.lit(0), *(F.max(c) - F.min(c) for c in numbers)).first()[1:]
    open_, closed = cells, []
    while numbers:
        widths = [(F.max(c) - F.min(c)).cast("double") / float(s or 1) for c, s in zip(numbers, spans)]
        stats = [F.struct(F.coalesce(w, F.lit(0.0)).alias("width"), F.lit(i).alias("axis"), F.percentile_approx(F.col(c).cast("double"), 0.5).alias("middle"), F.max(c).cast("double").alias("top")) for i, (c, w) in enumerate(zip(numbers, widths))]
        widest = open_.groupBy("node").agg(F.array_max(F.array(*stats)).alias("w"))
        value = reduce(lambda e, i: e.when(F.col("w.axis") == i, F.col(numbers[i]).cast("double")), range(1, len(numbers)), F.when(F.col("w.axis") == 0, F.col(numbers[0]).cast("double")))
        upper = F.when(F.col("w.middle") < F.col("w.top"), value > F.col("w.middle")).otherwise(value >= F.col("w.top"))
        halves = open_.join(widest, "node").withColumn("upper", F.coalesce(upper, F.lit(False))).drop("w")
        sizes = halves.groupBy("node").agg(F.sum(F.when(F.col("upper"), F.col("rows")).otherwise(0)).alias("above"), F.sum("rows").alias("total"))
        halves = halves.join(sizes, "node").withColumn("halved", (F.col("above") >= k) & (F.col("total") - F.col("above") >= k)).checkpoint()
        closed.append(halves.where(~F.col("halved")).select(*cells.columns))
        open_ = halves.where("halved").withColumn("node", F.xxhash64("node", "upper")).select(*cells.columns)
        if open_.isEmpty():
            break
    cells = reduce(DataFrame.unionByName, closed) if closed else cells
    bounds = cells.groupBy("node").agg(F.lit(0), *(f(c).alias(f"{c}_{side}") for c in numbers for side, f in (("low", F.min), ("high", F.max)))).drop("0")
    named = cells.join(bounds, "node").select(*_keys(keys), *(F.col(f"_group_{c}") for c in categories), *(f"{c}_{side}" for c in numbers for side in ("low", "high")))
    joined = df.join(named, _same(keys))
    out = []
    for c in df.columns:
        if c in numbers:
            out += [F.col(f"{c}_low"), F.col(f"{c}_high")]
        else:
            out.append(F.col(f"_group_{c}").alias(c) if c in categories else F.col(c))
    return joined.select(*out)
