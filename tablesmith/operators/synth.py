"""Synthesizers: fit small parameter tables from a real table with aggregations, then
sample any number of rows as projections over ``spark.range(n)`` with keyed draws.

Category frequencies stay distributed: a draw looks its category up with a
bucketed range join (each category's cumulative-share interval is split over
the fixed-width buckets it covers, about as many buckets as categories), so a
column with millions of values is never gathered in one place and a draw meets
one or two of them. Only parameters whose size is set by the number
of columns (means, correlation factors, quantile grids) return to the caller.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.functions import draws as D
from tablesmith.functions.columns import FLOATING_TYPES, NUMERIC_TYPES, TEMPORAL_TYPES, missing
from tablesmith.functions.stats import normal_cdf
from tablesmith.operators.generate import row_range
from tablesmith.operators.ranks import auto_buckets, cumulative_counts, exact_quantile_grid
from tablesmith.sources.tables import ensure_checkpoint_dir

EPOCH = "1970-01-01"


# ----------------------------------------------------------------- helpers


def numeric_view(df: DataFrame, name: str) -> Column:
    """Numbers as doubles; dates as days and timestamps as microseconds since the epoch."""
    t = df.schema[name].dataType
    c = F.col(name)
    if isinstance(t, T.DateType):
        return F.datediff(c, F.lit(EPOCH).cast("date")).cast("double")
    if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
        return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), c.cast("timestamp_ntz")).cast("double")
    if isinstance(t, FLOATING_TYPES):
        return F.when(~F.isnan(c), c.cast("double"))
    return c.cast("double")


def from_numeric(x: Column, t: T.DataType) -> Column:
    """Back from the numeric view to the column's own type (whole units for integers and dates)."""
    if isinstance(t, T.DateType):
        return F.date_add(F.lit(EPOCH).cast("date"), F.round(x).cast("int"))
    if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
        ts = F.timestamp_add("MICROSECOND", F.round(x).cast("bigint"), F.lit(EPOCH).cast("timestamp_ntz"))
        return ts if isinstance(t, T.TimestampNTZType) else ts.cast("timestamp")
    if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.round(x).cast(t)
    return x.cast(t)


def frequency_intervals(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Per (by..., column_name): each observed non-null value with its cumulative-share
    interval [lo, hi). Values are kept as text with their original type restored on draw.
    The table is stored once, since every draw from it reads it again."""
    ensure_checkpoint_dir(df.sparkSession)
    by = list(by)
    long = (
        df.select(*by, *[F.col(c).cast("string").alias(c) for c in columns])
        .unpivot(by, list(columns), "column_name", "value")
        .filter(F.col("value").isNotNull())
    )
    counts = long.groupBy(*by, "column_name", "value").agg(F.count(F.lit(1)).alias("_c"))
    ranked = cumulative_counts(counts, [*by, "column_name"], "value", "_c", "_cum", auto_buckets(df))
    totals = counts.groupBy(*by, "column_name").agg(F.sum("_c").alias("_n"))
    x = ranked.join(totals, on=[*by, "column_name"], how="inner")
    return x.select(
        *by,
        "column_name",
        "value",
        ((F.col("_cum") - F.col("_c")) / F.col("_n")).alias("lo"),
        (F.col("_cum") / F.col("_n")).alias("hi"),
    ).checkpoint()


#: Fewest buckets over which the intervals of one column, or of one group of it, are spread.
_MIN_BUCKETS, _MIN_GROUP_BUCKETS = 4096, 64


def draw_from_intervals(rows: DataFrame, u_col: str, intervals: DataFrame, column: str, out: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``out`` = the value whose [lo, hi) interval holds ``u_col``, or null where a group has no values.

    Intervals are exploded over the fixed-width buckets they overlap and
    equi-joined on (by..., bucket), then the one interval holding u is kept. With as
    many buckets as values, a uniform draw meets two intervals on average,
    whatever their shares.
    """
    by = list(by)
    iv = intervals.filter(F.col("column_name") == column).select(*by, F.col("value").alias(out), F.col("lo").alias("_lo"), F.col("hi").alias("_hi"))
    values = (iv.groupBy(*by).count().agg(F.max("count")).first()[0] or 0) if by else iv.count()
    buckets = min(max(values, _MIN_GROUP_BUCKETS if by else _MIN_BUCKETS), 1 << 30)
    first = F.floor(F.col("_lo") * float(buckets)).cast("int")
    last = F.least(F.ceil(F.col("_hi") * float(buckets)).cast("int") - 1, F.lit(buckets - 1))
    iv = iv.select(*(F.col(c).alias(f"_by_{c}") for c in by), out, "_lo", "_hi", F.explode(F.sequence(first, F.greatest(first, last))).alias("_bucket"))
    u = F.col(u_col)
    on = (F.least(F.floor(u * float(buckets)).cast("int"), F.lit(buckets - 1)) == F.col("_bucket")) & (u >= F.col("_lo")) & ((u < F.col("_hi")) | (F.col("_hi") >= 1.0))
    for c in by:
        on = on & (F.col(c) == F.col(f"_by_{c}"))
    return rows.join(iv, on, "left").drop("_bucket", "_lo", "_hi", *(f"_by_{c}" for c in by))


# ------------------------------------------------------------- independent


def independent_synthesis(df: DataFrame, n: int, seed: int) -> DataFrame:
    """n rows, each column drawn on its own: numbers from N(mean, sample deviation),
    unclipped; every other column by observed non-null frequency."""
    spark = df.sparkSession
    nums = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    cats = [f.name for f in df.schema.fields if f.name not in nums]
    stats = {}
    if nums:
        row = df.agg(
            *[F.avg(numeric_view(df, c)).alias(f"m::{c}") for c in nums],
            *[F.stddev_samp(numeric_view(df, c)).alias(f"s::{c}") for c in nums],
        ).first()
        stats = {c: (row[f"m::{c}"], row[f"s::{c}"] or 0.0) for c in nums}
    key = [F.col("id")]
    rows = row_range(spark, n).select(
        "id",
        *[D.normal(stats[c][0] or 0.0, stats[c][1], seed, f"independent.{c}", key).alias(c) for c in nums],
        *[D.uniform(seed, f"independent.{c}", key).alias(f"_u_{c}") for c in cats],
    )
    if cats:
        iv = frequency_intervals(df, cats)
        for c in cats:
            rows = draw_from_intervals(rows, f"_u_{c}", iv, c, f"_v_{c}").drop(f"_u_{c}")
    out = []
    for f in df.schema.fields:
        if f.name in nums:
            out.append(F.col(f.name).alias(f.name))
        else:
            out.append(F.col(f"_v_{f.name}").cast(f.dataType).alias(f.name))
    return rows.select(*out)


# ------------------------------------------------------------------ copula

GRID = 1001


@dataclass
class CopulaModel:
    """A fitted Gaussian copula.

    columns: (name, kind, type) with kind 'continuous' or 'categorical';
    grids: quantile grid per continuous column (GRID points, exact ends);
    intervals: distributed category intervals of categorical columns;
    correlation: the k x k correlation of normal scores, and its factor.
    """

    columns: list[tuple[str, str, T.DataType]]
    grids: dict[str, list[float]]
    intervals: DataFrame | None
    correlation: np.ndarray
    factor: np.ndarray
    null_rates: dict[str, float]

    def to_frames(self, spark: SparkSession) -> dict[str, DataFrame]:
        """The model as tables that can be saved and read back."""
        cols = spark.createDataFrame(
            [
                (i, name, kind, t.simpleString(), self.grids.get(name), float(self.null_rates.get(name, 0.0)))
                for i, (name, kind, t) in enumerate(self.columns)
            ],
            "position int, column_name string, kind string, data_type string, grid array<double>, null_rate double",
        )
        names = [c[0] for c in self.columns]
        corr = spark.createDataFrame(
            [(a, b, float(self.correlation[i, j])) for i, a in enumerate(names) for j, b in enumerate(names)],
            "column_a string, column_b string, correlation double",
        )
        frames = {"columns": cols, "correlation": corr}
        if self.intervals is not None:
            frames["categories"] = self.intervals
        return frames

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> CopulaModel:
        """The model that ``to_frames`` gave these tables."""
        rows = frames["columns"].orderBy("position").collect()
        at = {r["column_name"]: i for i, r in enumerate(rows)}
        corr = np.eye(len(rows))
        for r in frames["correlation"].collect():
            corr[at[r["column_a"]], at[r["column_b"]]] = r["correlation"]
        return cls(
            [(r["column_name"], r["kind"], T.DataType.fromDDL(r["data_type"])) for r in rows],
            {r["column_name"]: list(r["grid"]) for r in rows if r["grid"] is not None},
            frames.get("categories"),
            corr,
            np.linalg.cholesky(corr),
            {r["column_name"]: r["null_rate"] for r in rows},
        )


def _with_arrays(df: DataFrame, arrays: dict[str, list[float]]) -> DataFrame:
    """Attach parameter arrays as columns.

    Each array is one typed array literal (a single plan node built from a
    NumPy array), so long grids neither bloat the plan nor need a join.
    """
    return df.select("*", *[F.lit(np.asarray(v, dtype="float64")).alias(n) for n, v in arrays.items()])


def _grid_ranks(df: DataFrame, views: dict[str, Column], grids: dict[str, list[float]]) -> DataFrame:
    """Add ``_u_<name>``: the continuous rank in [0, 1] of each value within its quantile grid.

    A value's grid cell is found by MLlib's ``Bucketizer`` (a binary search on
    the JVM) over the distinct grid values; within the cell the rank is
    interpolated linearly, and a value equal to a repeated grid value takes
    the middle of its run.
    """
    from pyspark.ml.feature import Bucketizer

    names = list(views)
    x = df.select("*", *[F.coalesce(views[c], F.lit(float("nan"))).alias(f"_nv_{c}") for c in names])
    splits, arrays, sizes = [], {}, {}
    for c in names:
        grid = grids[c]
        uniq = sorted(set(grid))
        splits.append([float("-inf"), *uniq, float("inf")])
        arrays[f"_gu_{c}"] = uniq
        arrays[f"_gf_{c}"] = [grid.index(v) for v in uniq]
        arrays[f"_gl_{c}"] = [len(grid) - 1 - grid[::-1].index(v) for v in uniq]
        sizes[c] = (len(grid), len(uniq))
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=[f"_nv_{c}" for c in names], outputCols=[f"_b_{c}" for c in names], handleInvalid="keep"
    )
    x = _with_arrays(bucketizer.transform(x), arrays)
    for c in names:
        g, m = sizes[c]
        arr_u, arr_f, arr_l = F.col(f"_gu_{c}"), F.col(f"_gf_{c}"), F.col(f"_gl_{c}")
        k = F.col(f"_b_{c}").cast("int")
        v = F.col(f"_nv_{c}")
        lo = F.element_at(arr_u, k)
        hi = F.element_at(arr_u, k + 1)
        start = F.element_at(arr_l, k)
        end = F.element_at(arr_f, k + 1)
        mid = (F.element_at(arr_f, k) + F.element_at(arr_l, k)) / F.lit(2.0)
        inner = F.when(v == lo, mid).otherwise(start + (v - lo) / (hi - lo) * (end - start))
        top = (F.element_at(arr_f, m) + F.element_at(arr_l, m)) / F.lit(2.0)
        pos = F.when(k == 0, F.lit(0.0)).when(k == m, top).when(k < m, inner)
        x = x.withColumn(f"_u_{c}", F.when(~F.isnan(v), pos / F.lit(float(g - 1))))
    return x.drop(*[f"_nv_{c}" for c in names], *[f"_b_{c}" for c in names], *arrays)


def _grid_value(u: Column, grid_col: str, g: int) -> Column:
    """Inverse of the grid rank: the grid value at rank u, linearly interpolated."""
    arr = F.col(grid_col)
    pos = u * F.lit(float(g - 1))
    i = F.least(F.floor(pos).cast("int"), F.lit(g - 2))
    frac = pos - i
    lo = F.element_at(arr, i + 1)
    hi = F.element_at(arr, i + 2)
    return lo + frac * (hi - lo)


def _nearest_psd(c: np.ndarray) -> np.ndarray:
    c = np.nan_to_num((c + c.T) / 2.0, nan=0.0)
    np.fill_diagonal(c, 1.0)
    w, v = np.linalg.eigh(c)
    w = np.clip(w, 1e-6, None)
    c = (v * w) @ v.T
    d = np.sqrt(np.diag(c))
    return c / np.outer(d, d)


def _with_ranks(df: DataFrame, model_cols, grids, intervals, seed: int, key: Sequence[Column]) -> DataFrame:
    """Add ``_u_<name>``, the rank in [0, 1] of every modelled column (a tie takes the middle of its
    run, a category is spread over its interval by a keyed draw). Missing values have none."""
    views = {name: numeric_view(df, name) for name, kind, _ in model_cols if kind == "continuous"}
    x = _grid_ranks(df, views, grids) if views else df
    for name, kind, _ in model_cols:
        if kind == "categorical":
            iv = intervals.filter(F.col("column_name") == name).select(
                F.col("value").alias(f"_cv_{name}"), F.col("lo").alias(f"_lo_{name}"), F.col("hi").alias(f"_hi_{name}")
            )
            x = x.withColumn(f"_cv_{name}", F.col(name).cast("string")).join(iv, on=f"_cv_{name}", how="left")
            spread = D.uniform(seed, f"copula.spread.{name}", key)
            x = x.withColumn(f"_u_{name}", F.col(f"_lo_{name}") + spread * (F.col(f"_hi_{name}") - F.col(f"_lo_{name}")))
    return x


def with_ranks(df: DataFrame, model: CopulaModel, seed: int, key: Sequence[Column]) -> DataFrame:
    """Add ``_u_<name>``, each value's rank in [0, 1] within its column's marginal."""
    return _with_ranks(df, model.columns, model.grids, model.intervals, seed, key)


def _correlation(a: Column, b: Column) -> Column:
    """Pearson correlation over rows that hold both values; null if one of them never changes."""
    return F.try_divide(F.regr_sxy(a, b), F.sqrt(F.regr_sxx(a, b) * F.regr_syy(a, b)))


def copula_fit(
    df: DataFrame,
    seed: int = 42,
    key: Sequence[Column] | None = None,
    grid: int = GRID,
    columns: Sequence[str] | None = None,
) -> CopulaModel:
    """Fit marginals and the correlation of normal scores.

    Numbers, dates and timestamps get an exact quantile grid; text and
    booleans get frequency intervals. The correlation r of two normal scores follows
    from the rank correlation s of the values, r = 2 sin(pi s / 6), which a few wild
    values cannot hide. One aggregation gives all of them; the k x k matrix is made positive definite and
    factored on the caller's side.
    """
    wanted = list(columns) if columns is not None else list(df.columns)
    model_cols = []
    for f in df.schema.fields:
        if f.name not in wanted:
            continue
        kind = "continuous" if isinstance(f.dataType, (*NUMERIC_TYPES, *TEMPORAL_TYPES)) else "categorical"
        model_cols.append((f.name, kind, f.dataType))
    cont = [c for c, k, _ in model_cols if k == "continuous"]
    cats = [c for c, k, _ in model_cols if k == "categorical"]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c, _, _ in model_cols:
        aggs.append(F.sum(F.when(missing(df, c), 1).otherwise(0)).alias(f"null::{c}"))
    row = df.agg(*aggs).first()
    rows = row["_rows"] or 1
    grids = {}
    if cont:
        long = df.select(*[numeric_view(df, c).alias(c) for c in cont]).unpivot([], cont, "column_name", "value")
        for r in exact_quantile_grid(long, ["column_name"], "value", grid).collect():
            grids[r["column_name"]] = [float(v) for v in r["grid"]]
        for c in cont:
            grids.setdefault(c, [0.0] * grid)
    null_rates = {c: row[f"null::{c}"] / rows for c, _, _ in model_cols}
    intervals = frequency_intervals(df, cats) if cats else None
    if key is None:
        key = [F.xxhash64(*[F.col(c) for c in wanted])]
    ranked = _with_ranks(df, model_cols, grids, intervals, seed, key)
    names = [c for c, _, _ in model_cols]
    k = len(names)
    pairs = [(i, j) for i in range(k) for j in range(i + 1, k)]
    corr = np.eye(k)
    if pairs:
        got = ranked.agg(*[_correlation(F.col(f"_u_{names[i]}"), F.col(f"_u_{names[j]}")).alias(f"c{i}_{j}") for i, j in pairs]).first()
        for i, j in pairs:
            v = got[f"c{i}_{j}"]
            corr[i, j] = corr[j, i] = 0.0 if v is None or math.isnan(v) else 2.0 * math.sin(math.pi * v / 6.0)
    corr = np.round(_nearest_psd(corr), 10)
    factor = np.linalg.cholesky(corr)
    return CopulaModel(model_cols, grids, intervals, corr, factor, null_rates)


def correlated(factor: np.ndarray, normals: Sequence[str]) -> list[Column]:
    """The product of a lower triangular factor and independent normal columns."""
    out = []
    for i in range(len(factor)):
        z = None
        for j in range(i + 1):
            coef = float(factor[i, j])
            if coef == 0.0:
                continue
            term = F.lit(coef) * F.col(normals[j])
            z = term if z is None else z + term
        out.append(z if z is not None else F.lit(0.0))
    return out


def copula_sample(
    model: CopulaModel, spark: SparkSession, n: int, seed: int, keep_nulls: bool = False, row_number: str | None = None
) -> DataFrame:
    """n rows from the copula: correlated normals through each column's marginal.

    The factor multiplies k keyed normals in one projection; each continuous
    value is read off its quantile grid, each category found by range join.
    ``keep_nulls`` makes each column miss as often as it did in the fitted table, and
    ``row_number`` names a further column with 0 .. n-1.
    """
    k = len(model.columns)
    key = [F.col("id")]
    e = D.standard_normals(k, seed, "copula.sample", key)
    base = row_range(spark, n).select("id", *[e[i].alias(f"_e{i}") for i in range(k)])
    x = base.select("id", *[z.alias(f"_z{i}") for i, z in enumerate(correlated(model.factor, [f"_e{i}" for i in range(k)]))])
    x = x.select("id", *[normal_cdf(F.col(f"_z{i}")).alias(f"_u{i}") for i in range(k)])
    return values_at_ranks(x, model, seed, key, keep_nulls, [F.col("id").alias(row_number)] if row_number else [])


def values_at_ranks(
    x: DataFrame, model: CopulaModel, seed: int, key: Sequence[Column], keep_nulls: bool = False, keep: Sequence[Column] = ()
) -> DataFrame:
    """The ``keep`` columns, and for each modelled column the value at rank ``_u0``, ``_u1``, ... of its marginal."""
    grid_cols = {f"_grid_{name}": model.grids[name] for name, kind, _ in model.columns if kind == "continuous"}
    if grid_cols:
        x = _with_arrays(x, grid_cols)
    for i, (name, kind, t) in enumerate(model.columns):
        if kind == "categorical":
            x = draw_from_intervals(x, f"_u{i}", model.intervals, name, f"_v{i}")
    out = []
    for i, (name, kind, t) in enumerate(model.columns):
        if kind == "continuous":
            v = from_numeric(_grid_value(F.col(f"_u{i}"), f"_grid_{name}", len(model.grids[name])), t)
        else:
            v = F.col(f"_v{i}").cast(t)
        rate = model.null_rates.get(name, 0.0)
        if keep_nulls and rate > 0:
            v = F.when(D.uniform(seed, f"copula.null.{name}", key) >= F.lit(rate), v)
        out.append(v.alias(name))
    return x.select(*keep, *out)


def copula_synthesis(
    df: DataFrame, n: int, seed: int, key: Sequence[Column] | None = None, columns: Sequence[str] | None = None
) -> DataFrame:
    return copula_sample(copula_fit(df, seed, key, columns=columns), df.sparkSession, n, seed)


# ------------------------------------------------------------- conditional


def apportioned_intervals(df: DataFrame, column: str, n: int) -> DataFrame:
    """Shares of n rows for each value of ``column``, as intervals for ``draw_from_intervals``.

    Every value gets one row if n allows it, and the other rows go to values by what their
    share has beyond one row, each part rounded where it begins and ends. Drawn at (i + 0.5) / n for i = 0 .. n-1, each value
    comes exactly as often as its share says.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counts = df.select(F.col(column).cast("string").alias("value")).dropna().groupBy("value").agg(F.count(F.lit(1)).alias("_c"), F.lit(1).alias("_one"))
    counts = counts.checkpoint()
    values, rows = counts.agg(F.count(F.lit(1)), F.sum("_c")).first()
    each = 1 if 0 < values <= n else 0
    part = F.greatest(F.col("_c") * F.lit(float(n)) / F.lit(float(rows or 1)) - each, F.lit(0.0))
    counts = counts.withColumn("_part", part)
    parts = counts.agg(F.sum("_part")).first()[0] or 1.0
    ranked = cumulative_counts(counts, [], "value", "_part", "_cum", auto_buckets(df))
    ranked = cumulative_counts(ranked, [], "value", "_one", "_rank", auto_buckets(df))

    def place(cum: Column, rank: Column) -> Column:
        return (F.round(cum * F.lit((n - each * values) / parts)) + rank * each) / F.lit(float(max(n, 1)))

    before = place(F.col("_cum") - F.col("_part"), F.col("_rank") - 1)
    shares = ranked.select(F.lit(column).alias("column_name"), "value", before.alias("lo"), place(F.col("_cum"), F.col("_rank")).alias("hi"))
    return shares.where("lo < hi").checkpoint()


def conditional_synthesis(df: DataFrame, n: int, seed: int, by: str, borrowed_rows: int | None = None) -> DataFrame:
    """Rows that keep each category's own distributions, rare categories included.

    Per category of ``by``: the mean vector and covariance of the numeric columns (dates as
    day numbers), and their observed ranges, all from one grouped aggregation. Each number is
    fitted on the values that are present; a column without any in a category stays null
    there. A category's covariance is averaged with the common covariance within categories,
    which weighs as much as ``borrowed_rows`` rows, so it fades as the category grows. Other
    columns follow their frequencies in the category. The n rows are shared out by frequency
    with at least one for each category, if n allows it. The Cholesky factors of many categories
    are computed at once, in Arrow batches of the table of categories.
    """
    spark = df.sparkSession
    nums = [f.name for f in df.schema.fields if f.name != by and isinstance(f.dataType, (*NUMERIC_TYPES, *TEMPORAL_TYPES))]
    others = [f.name for f in df.schema.fields if f.name not in nums and f.name != by]
    k = len(nums)
    borrowed = borrowed_rows or (k + 2)
    view = df.select(F.col(by).cast("string").alias(by), *[numeric_view(df, c).alias(c) for c in nums]).dropna(subset=[by])
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    aggs = [F.count(F.col(nums[i]) + F.col(nums[j])).alias(f"n{i}_{j}") for i, j in pairs]
    aggs += [F.covar_samp(nums[i], nums[j]).alias(f"cv{i}_{j}") for i, j in pairs]
    aggs += [f(c).alias(f"{name}{i}") for name, f in (("m", F.avg), ("lo", F.min), ("hi", F.max)) for i, c in enumerate(nums)]
    ensure_checkpoint_dir(spark)
    strata = view.groupBy(by).agg(F.count(F.lit(1)).alias("_rows"), *aggs).checkpoint()
    degrees = {(i, j): F.when(F.col(f"cv{i}_{j}").isNotNull(), F.col(f"n{i}_{j}") - 1) for i, j in pairs}
    common = strata.agg(F.max("_rows"), *[(F.sum(d * F.col(f"cv{i}_{j}")) / F.sum(d)).alias(f"cv{i}_{j}") for (i, j), d in degrees.items()]).first()

    def factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = np.array([common[f"cv{i}_{j}"] or 0.0 for i, j in pairs])
        upper, lower = np.triu_indices(k), np.tril_indices(k)
        for batch in batches:
            rows, own = (
                np.array([batch.column(f"{name}{i}_{j}").to_numpy(zero_copy_only=False) for i, j in pairs], "float64").reshape(len(pairs), -1).T
                for name in ("n", "cv")
            )
            weight = np.where(np.isnan(own), 0.0, rows / (rows + borrowed))
            cov = np.zeros((batch.num_rows, k, k))
            cov[:, upper[0], upper[1]] = cov[:, upper[1], upper[0]] = weight * np.nan_to_num(own) + (1 - weight) * shared
            w, vec = np.linalg.eigh(cov)
            cov = (vec * np.clip(w, 1e-12, None)[:, None, :]) @ vec.transpose(0, 2, 1)
            chol = np.linalg.cholesky(cov + 1e-12 * np.eye(k))[:, lower[0], lower[1]]
            yield pa.RecordBatch.from_arrays([batch.column(by), pa.array(list(chol), pa.list_(pa.float64()))], [by, "chol"])

    chol = strata.select(by, *[f"{name}{i}_{j}" for name in ("n", "cv") for i, j in pairs]).mapInArrow(factors, f"`{by}` string, chol array<double>")
    params = strata.join(chol, on=by, how="inner")
    key = [F.col("id")]
    rows = row_range(spark, n).select("id", ((F.col("id") + F.lit(0.5)) / F.lit(float(max(n, 1)))).alias("_u"))
    rows = draw_from_intervals(rows, "_u", apportioned_intervals(df, by, n), by, by).drop("_u")
    x = rows.join(params, on=by, how="left")
    e = D.standard_normals(k, seed, "conditional.sample", key)
    tril = list(zip(*np.tril_indices(k)))
    for i in range(k):
        z = F.col(f"m{i}")
        for idx, (a, b) in enumerate(tril):
            if a == i:
                z = z + F.element_at(F.col("chol"), idx + 1) * e[b]
        x = x.withColumn(f"_x{i}", F.least(F.greatest(z, F.col(f"lo{i}")), F.col(f"hi{i}")))
    if others:
        iv = frequency_intervals(df.withColumn(by, F.col(by).cast("string")), others, [by])
        for c in others:
            x = x.withColumn(f"_uo_{c}", D.uniform(seed, f"conditional.{c}", key))
            x = draw_from_intervals(x, f"_uo_{c}", iv, c, f"_vo_{c}", [by]).drop(f"_uo_{c}")
    out = []
    for f in df.schema.fields:
        if f.name == by:
            out.append(F.col(by).cast(f.dataType).alias(by))
        elif f.name in nums:
            out.append(from_numeric(F.col(f"_x{nums.index(f.name)}"), f.dataType).alias(f.name))
        else:
            out.append(F.col(f"_vo_{f.name}").cast(f.dataType).alias(f.name))
    return x.select(*out)


# --------------------------------------------------------- noisy marginals


@dataclass(frozen=True)
class NumericDomain:
    lo: float
    hi: float
    bins: int


def noisy_marginal_synthesis(
    df: DataFrame, n: int, epsilon: float, domains: dict[str, NumericDomain | Sequence[str]], seed: int
) -> DataFrame:
    """Rows sampled column by column from histograms with Laplace noise.

    Histograms are over caller-supplied domains only (numeric ranges cut into
    bins, or category lists), built by a grouped count and a left join from the
    full domain, so every domain cell is present. The budget is split evenly
    over the columns: each count gets Laplace noise of scale k / epsilon, is
    clipped at zero and normalized. Numbers are drawn uniformly inside their
    bin. Private only with a secret seed and domains that do not come from the data.
    """
    spark = df.sparkSession
    k = len(domains)
    scale = k / float(epsilon)
    cells = []
    for c, dom in domains.items():
        if isinstance(dom, NumericDomain):
            width = (dom.hi - dom.lo) / dom.bins
            cell = F.least(F.greatest(F.floor((numeric_view(df, c) - F.lit(dom.lo)) / F.lit(width)), F.lit(0)), F.lit(dom.bins - 1))
            obs = df.select(cell.cast("int").cast("string").alias("cell")).filter(F.col("cell").isNotNull())
            full = spark.range(dom.bins).select(F.col("id").cast("int").cast("string").alias("cell"))
        else:
            obs = df.select(F.col(c).cast("string").alias("cell")).filter(F.col("cell").isin(list(dom)))
            full = spark.createDataFrame([(v,) for v in dom], "cell string")
        counts = obs.groupBy("cell").agg(F.count(F.lit(1)).alias("_c"))
        h = full.join(counts, on="cell", how="left").fillna(0, subset=["_c"])
        noisy = F.greatest(F.lit(0.0), F.col("_c") + D.laplace(scale, seed, f"noisy.{c}", [F.col("cell")]))
        cells.append(h.select(F.lit(c).alias("column_name"), "cell", noisy.alias("_w")))
    hist = cells[0]
    for h in cells[1:]:
        hist = hist.unionByName(h)
    ranked = cumulative_counts(hist, ["column_name"], "cell", "_w", "_cum", 1)
    totals = hist.groupBy("column_name").agg(F.sum("_w").alias("_t"), F.count(F.lit(1)).alias("_k"))
    iv = ranked.join(totals, on="column_name").select(
        "column_name",
        F.col("cell").alias("value"),
        F.when(F.col("_t") > 0, (F.col("_cum") - F.col("_w")) / F.col("_t")).otherwise(F.lit(0.0)).alias("lo"),
        F.when(F.col("_t") > 0, F.col("_cum") / F.col("_t")).otherwise(F.lit(1.0)).alias("hi"),
    ).filter(F.col("hi") > F.col("lo"))
    key = [F.col("id")]
    rows = row_range(spark, n).select("id", *[D.uniform(seed, f"noisy.pick.{c}", key).alias(f"_u_{c}") for c in domains])
    for c in domains:
        rows = draw_from_intervals(rows, f"_u_{c}", iv, c, f"_cell_{c}")
    out = []
    for f in df.schema.fields:
        if f.name not in domains:
            continue
        dom = domains[f.name]
        if isinstance(dom, NumericDomain):
            width = (dom.hi - dom.lo) / dom.bins
            v = F.lit(dom.lo) + (F.col(f"_cell_{f.name}").cast("double") + D.uniform(seed, f"noisy.in.{f.name}", key)) * F.lit(width)
            out.append(from_numeric(v, f.dataType).alias(f.name))
        else:
            out.append(F.col(f"_cell_{f.name}").cast(f.dataType).alias(f.name))
    return rows.select(*out)


# -------------------------------------------------------------- time series


def timeseries_synthesis(
    df: DataFrame,
    ts: str,
    value: str,
    step_seconds: int,
    period: int,
    seed: int,
    by: str | None = None,
    chunk: int = 100_000,
) -> DataFrame:
    """Fit a linear trend, seasonal mean residuals by phase and residual spread, per
    entity; sample a new series of the same length per entity, continuing its grid.

    Phase = step index mod ``period``. Output is generated in chunks of at most
    ``chunk`` steps, each chunk its own task, so one busy entity is spread over
    many tasks.
    """
    single = by is None
    if single:
        df = df.withColumn("_entity", F.lit("all"))
        by = "_entity"
    secs = F.timestamp_diff("SECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col(ts).cast("timestamp_ntz"))
    clean = df.select(by, F.floor(secs / F.lit(step_seconds)).alias("_t"), numeric_view(df, value).alias("_y")).dropna()
    fit = clean.groupBy(by).agg(
        F.regr_slope("_y", "_t").alias("_slope"),
        F.regr_intercept("_y", "_t").alias("_icpt"),
        F.avg("_y").alias("_mean"),
        F.count(F.lit(1)).alias("_n"),
        F.max("_t").alias("_t1"),
    )
    fit = fit.select(
        by,
        F.coalesce("_slope", F.lit(0.0)).alias("_slope"),
        F.coalesce("_icpt", F.col("_mean")).alias("_icpt"),
        "_n",
        "_t1",
    )
    resid = clean.join(fit, on=by, how="inner")
    resid = resid.withColumn("_r", F.col("_y") - (F.col("_icpt") + F.col("_slope") * F.col("_t"))).withColumn(
        "_phase", F.pmod(F.col("_t"), F.lit(period))
    )
    season = resid.groupBy(by, "_phase").agg(F.avg("_r").alias("_season"))
    spread = resid.join(season, on=[by, "_phase"]).groupBy(by).agg(
        F.stddev_samp(F.col("_r") - F.col("_season")).alias("_sd")
    )
    params = fit.join(spread, on=by, how="left")
    chunks = params.select(
        by,
        "_slope",
        "_icpt",
        F.coalesce("_sd", F.lit(0.0)).alias("_sd"),
        "_t1",
        "_n",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / F.lit(chunk)).cast("int"))).alias("_chunk"),
    ).repartition(by, "_chunk")
    start = F.col("_chunk") * F.lit(chunk)
    stop = F.least(start + F.lit(chunk), F.col("_n")) - 1
    steps = chunks.withColumn("_j", F.explode(F.sequence(start.cast("bigint"), stop.cast("bigint"))))
    steps = steps.withColumn("_tt", F.col("_t1") + F.lit(1) + F.col("_j")).withColumn("_phase", F.pmod(F.col("_tt"), F.lit(period)))
    x = steps.join(season, on=[by, "_phase"], how="left")
    key = [F.col(by).cast("string"), F.col("_j")]
    y = F.col("_icpt") + F.col("_slope") * F.col("_tt") + F.coalesce(F.col("_season"), F.lit(0.0)) + D.normal(
        0.0, F.col("_sd"), seed, "timeseries.noise", key
    )
    stamp = F.timestamp_add("SECOND", F.col("_tt") * F.lit(step_seconds), F.lit(EPOCH).cast("timestamp_ntz"))
    out = x.select(by, stamp.alias(ts), from_numeric(y, df.schema[value].dataType).alias(value))
    return out.drop("_entity") if single else out


# ---------------------------------------------------------------- geo jitter


def geo_jitter(df: DataFrame, lat: str, lon: str, sigma: float, key: Sequence[Column], seed: int) -> DataFrame:
    """Coordinates moved by independent N(0, sigma) draws and clipped to the observed box;
    nulls stay null and every other column is unchanged."""
    box = df.agg(F.min(lat), F.max(lat), F.min(lon), F.max(lon)).first()
    (la0, la1, lo0, lo1) = (box[0], box[1], box[2], box[3])

    def moved(name: str, lo, hi) -> Column:
        c = F.col(name)
        if lo is None:
            return c
        v = c + D.normal(0.0, sigma, seed, f"geo.{name}", key)
        return F.when(c.isNotNull(), F.least(F.greatest(v, F.lit(lo)), F.lit(hi)))

    return df.withColumn(lat, moved(lat, la0, la1)).withColumn(lon, moved(lon, lo0, lo1))
