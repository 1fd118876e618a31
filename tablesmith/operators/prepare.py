"""Preparing tables for fitting and scoring: null removal, exact seeded sampling,
hold-out splits, balanced real/synthetic unions, shared label codes and
standardization.

Sampling takes the rows with the smallest keyed hashes. The n-th smallest hash is
found from counts of hash ranges instead of a global sort.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.functions.columns import missing, shared_numeric_columns
from tablesmith.operators.ranks import auto_buckets, cumulative_counts


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows in which no column is null and no floating column is NaN; repeats kept."""
    cond = None
    for c in df.columns:
        ok = ~missing(df, c)
        cond = ok if cond is None else cond & ok
    return df if cond is None else df.filter(cond)


#: Bits of the hash that one count of ranges looks at.
_RANGE_BITS = 16


def _hash(seed: int, key: Sequence[Column]) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.lit("sample"), *key)


def lowest_hash_flag(df: DataFrame, n: int, key: Sequence[Column | str], seed: int, flag: str = "_picked") -> DataFrame:
    """Flag exactly ``min(n, rows)`` rows: those with the smallest keyed hashes.

    The threshold is found by counting rows per leading bits of the hash: whole ranges are
    taken while they fit, and only the range on the border is counted again by its next bits.
    The driver sees one count per range. Rows that share a full hash are told apart by the key.
    """
    key = [F.col(k) if isinstance(k, str) else k for k in key]
    x = df.withColumn("_h", _hash(seed, key))
    low, need = None, n
    for shift in range(64 - _RANGE_BITS, -1, -_RANGE_BITS):
        part = x if low is None else x.where(F.shiftright("_h", shift + _RANGE_BITS) == low)
        counts = part.groupBy(F.shiftright("_h", shift).alias("part")).count().toArrow().sort_by("part")
        for low, rows in zip(*(c.to_pylist() for c in counts.columns)):
            if need <= rows:
                break
            need -= rows
        else:
            return x.withColumn(flag, F.lit(True)).drop("_h")
        if need == rows or need == 0:
            last = F.shiftright("_h", shift)
            return x.withColumn(flag, last <= low if need else last < low).drop("_h")
    border = F.col("_h") == low
    edge = [tuple(r) for r in x.where(border).select(*key).sort(*key).limit(int(need)).collect()]
    chosen = F.lit(False)
    for values in edge:
        same = F.lit(True)
        for column, value in zip(key, values):
            same = same & column.eqNullSafe(F.lit(value))
        chosen = chosen | same
    return x.withColumn(flag, (F.col("_h") < low) | (border & chosen)).drop("_h")


def sample_exact(df: DataFrame, n: int, key: Sequence[Column | str], seed: int = 42) -> DataFrame:
    """Exactly n rows without replacement (the whole table if it is not larger).

    Every row has the same chance and the choice depends only on the seed and
    each row's key, not on partitioning.
    """
    return lowest_hash_flag(df, n, key, seed).filter(F.col("_picked")).drop("_picked")


def holdout_split(df: DataFrame, key: Sequence[Column | str], test: float = 0.3, seed: int = 42) -> DataFrame:
    """Add ``split``: exactly ceil(test x rows) rows are 'test', the rest 'train'.

    The split ignores column values and each copy of a repeated row is
    assigned on its own (through its row key).
    """
    rows = df.count()
    n_test = math.ceil(test * rows - 1e-9)
    flagged = lowest_hash_flag(df, n_test, key, seed)
    return flagged.withColumn("split", F.when(F.col("_picked"), F.lit("test")).otherwise(F.lit("train"))).drop("_picked")


def balanced_union(
    real: DataFrame,
    syn: DataFrame,
    real_key: Sequence[Column | str],
    syn_key: Sequence[Column | str],
    seed: int = 42,
    label: str = "is_real",
) -> DataFrame:
    """Both tables cut to the smaller row count by seeded exact sampling and stacked,
    labelled 1 for real rows and 0 for synthetic ones."""
    m = min(real.count(), syn.count())
    r = sample_exact(real, m, real_key, seed).withColumn(label, F.lit(1))
    s = sample_exact(syn, m, syn_key, seed).withColumn(label, F.lit(0))
    return r.unionByName(s)


def encode_labels(real: DataFrame, syn: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One integer code per text value and column, shared by both tables.

    Values become text, a null becoming 'nan'; the distinct texts of both
    tables are numbered 0, 1, 2, ... in code-point order. Numbering uses
    range-partitioned running counts, so a large dictionary is never sorted
    in one task.
    """
    if cols is None:
        other = set(syn.columns)
        cols = [f.name for f in real.schema.fields if f.dataType.simpleString() == "string" and f.name in other]
    cols = list(cols)

    def texts(df: DataFrame) -> DataFrame:
        wide = df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("nan")).alias(c) for c in cols])
        return wide.unpivot([], cols, "column_name", "value")

    distinct = texts(real).unionByName(texts(syn)).distinct().withColumn("_one", F.lit(1))
    ranked = cumulative_counts(distinct, ["column_name"], "value", "_one", "_cum", auto_buckets(real, syn))
    return ranked.select("column_name", "value", (F.col("_cum") - 1).cast("bigint").alias("code"))


def scaling_parameters(real: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each column after null and NaN become 0; a zero
    deviation becomes 1. One aggregation whose 2k numbers return to the caller."""
    aggs = []
    for c in cols:
        v = F.coalesce(F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")), F.lit(0.0))
        aggs += [F.avg(v).alias(f"m::{c}"), F.stddev_pop(v).alias(f"s::{c}")]
    row = real.agg(*aggs).first()
    out = {}
    for c in cols:
        m = row[f"m::{c}"] or 0.0
        s = row[f"s::{c}"]
        out[c] = (m, 1.0 if not s else s)
    return out


def scaled(df: DataFrame, c: str, params: dict[str, tuple[float, float]]) -> Column:
    m, s = params[c]
    v = F.coalesce(F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")), F.lit(0.0))
    return (v - F.lit(m)) / F.lit(s)


def standardize(real: DataFrame, syn: DataFrame, by: str = "candidate_id", keep: Sequence[str] = ()) -> DataFrame:
    """Both tables' shared numeric columns scaled by the real table's mean and population
    deviation, nulls and NaN set to 0 first; one output row per input row."""
    cols = shared_numeric_columns(real, syn, exclude=(by,))
    params = scaling_parameters(real, cols)
    keep = [k for k in keep if k in real.columns and k in syn.columns]
    r = real.select(
        F.lit("real").alias("side"),
        F.lit(None).cast("string").alias(by),
        *keep,
        *[scaled(real, c, params).alias(c) for c in cols],
    )
    s = syn.select(
        F.lit("synthetic").alias("side"),
        F.col(by).cast("string").alias(by),
        *keep,
        *[scaled(syn, c, params).alias(c) for c in cols],
    )
    return r.unionByName(s)
