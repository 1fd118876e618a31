"""Exact running counts and quantiles without a single-task window.

A window partitioned only by a column name would put the whole column in one
task. Instead, the rows are range-partitioned by group and value, running
sums are taken inside each range, and each range gets the
total of the ranges before it from a small table of range totals. The cut
points only affect balance, never the result, so everything stays exact.

Inputs are pre-aggregated to distinct ``(group, value, count)`` rows first, so
a value repeated by a third of the table is still one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.sources.tables import ensure_checkpoint_dir

_ONE = "_one_group"


def stored_ranges(df: DataFrame, ranges: int, order: Sequence[str], name: str) -> DataFrame:
    """``df`` cut into ranges by ``order``, numbered ``name``; equal keys share a range."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.repartitionByRange(ranges, *order).withColumn(name, F.spark_partition_id()).checkpoint()


def _cumulative_by_range(
    df: DataFrame, group: list[str], value_col: str, count_col: str, out_col: str, b: int
) -> DataFrame:
    """Running sums by range partitioning.

    Range partitioning on (group, value) gives partitions whose ids increase
    with the key, so a partition id is a bucket in key order; each bucket's
    offset comes from a small table of bucket totals. The buckets are stored, since
    ranges found a second time could differ.
    """
    x = stored_ranges(df, b, [*group, value_col], "_bucket")
    totals = x.groupBy(*group, "_bucket").agg(F.sum(count_col).alias("_total"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "_bucket", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    x = x.join(offsets, on=[*group, "_bucket"], how="inner")
    w = Window.partitionBy(*group, "_bucket").orderBy(value_col).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return x.withColumn(out_col, F.col("_offset") + F.sum(count_col).over(w)).drop("_bucket", "_offset")


ROWS_PER_BUCKET = 2_000_000


def auto_buckets(*inputs: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Bucket count for running sums over data derived from ``inputs``: one bucket per
    ``rows_per_bucket`` input rows, so one task never sorts more than that many. Inputs that
    need several buckets get at least one for each core."""
    rows = sum(df.count() for df in inputs)
    buckets = max(1, -(-rows // rows_per_bucket))
    return max(buckets, inputs[0].sparkSession.sparkContext.defaultParallelism) if buckets > 1 else 1


def _buckets(df: DataFrame, buckets: int | None) -> int:
    if buckets is not None:
        return max(1, int(buckets))
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def cumulative_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: str,
    out_col: str = "cum",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = sum of ``count_col`` over the group's rows whose value is <= this row's.

    ``df`` must hold distinct (group, value) rows and a non-null orderable value.
    """
    group = list(group_cols)
    added = not group
    if added:
        df = df.withColumn(_ONE, F.lit(0))
        group = [_ONE]
    b = _buckets(df, buckets)
    if b > 1:
        out = _cumulative_by_range(df, group, value_col, count_col, out_col, b)
    else:
        w = Window.partitionBy(*group).orderBy(value_col).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        out = df.withColumn(out_col, F.sum(count_col).over(w))
    return out.drop(_ONE) if added else out


def exact_quantile(
    values: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    prob: float,
    out_col: str = "quantile",
    buckets: int | None = None,
) -> DataFrame:
    """Exact quantile per group, linear interpolation at position prob * (N - 1) of the sorted values.

    ``values`` holds one row per observation; nulls are ignored.
    """
    group = list(group_cols)
    single = not group
    if single:
        values = values.withColumn(_ONE, F.lit(0))
        group = [_ONE]
    counted = values.filter(F.col(value_col).isNotNull()).groupBy(*group, value_col).agg(F.count("*").alias("_c"))
    ranked = cumulative_counts(counted, group, value_col, "_c", "_cum", buckets)
    totals = counted.groupBy(*group).agg(F.sum("_c").alias("_n"))
    x = ranked.join(totals, on=group, how="inner")
    pos = F.lit(float(prob)) * (F.col("_n") - 1)
    x = x.withColumn("_pos", pos).withColumn("_lo", F.floor("_pos")).withColumn("_hi", F.ceil("_pos"))
    start = F.col("_cum") - F.col("_c")

    def holds(rank):
        return (start <= rank) & (rank < F.col("_cum"))

    agg = x.groupBy(*group).agg(
        F.max(F.when(holds(F.col("_lo")), F.col(value_col))).alias("_vlo"),
        F.max(F.when(holds(F.col("_hi")), F.col(value_col))).alias("_vhi"),
        F.first("_pos").alias("_pos"),
        F.first("_lo").alias("_lo"),
    )
    out = agg.select(
        *group,
        (F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))).alias(out_col),
    )
    return out.drop(_ONE) if single else out


def exact_quantile_grid(values: DataFrame, group_cols: Sequence[str], value_col: str, points: int) -> DataFrame:
    """Exact quantiles at probabilities 0, 1/(points-1), ..., 1 per group, as one
    ``grid`` array per group (linear interpolation at position p (N - 1)).

    Each distinct value knows the rank range it covers, so it only emits the few
    grid positions that fall in that range; no group is ever sorted in one task
    and the result does not depend on partitioning.
    """
    group = list(group_cols)
    counted = values.filter(F.col(value_col).isNotNull()).groupBy(*group, value_col).agg(F.count("*").alias("_c"))
    ranked = cumulative_counts(counted, group, value_col, "_c", "_cum", None)
    totals = counted.groupBy(*group).agg(F.sum("_c").alias("_n"))
    x = ranked.join(totals, on=group, how="inner")
    g1 = float(points - 1)
    scale = F.lit(g1) / F.greatest(F.col("_n") - 1, F.lit(1)).cast("double")
    start = F.col("_cum") - F.col("_c")
    # grid index g sits at rank position g / scale; it needs this value when the floor
    # or the ceiling of that position falls in [start, cum), i.e. (start-1)*scale < g < cum*scale
    first = F.greatest(F.floor((start - 1) * scale), F.lit(0)).cast("int")
    last = F.least(F.ceil(F.col("_cum") * scale), F.lit(points - 1)).cast("int")
    x = x.withColumn("_g", F.explode(F.sequence(first, F.greatest(first, last))))
    pos = F.col("_g").cast("double") * (F.col("_n") - 1).cast("double") / F.lit(g1)
    x = x.withColumn("_p", pos)

    def holds(rank):
        return (start <= rank) & (rank < F.col("_cum"))

    at = x.groupBy(*group, "_g").agg(
        F.max(F.when(holds(F.floor("_p")), F.col(value_col))).alias("_lo"),
        F.max(F.when(holds(F.ceil("_p")), F.col(value_col))).alias("_hi"),
        F.first("_p").alias("_p"),
    )
    at = at.select(*group, "_g", (F.col("_lo") + (F.col("_p") - F.floor("_p")) * (F.col("_hi") - F.col("_lo"))).alias("_v"))
    return at.groupBy(*group).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_g", "_v"))), lambda s: s["_v"]).alias("grid")
    )
