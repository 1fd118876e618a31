"""Statistical comparison of synthetic tables with a real one.

Every function takes the real table and a table of synthetic rows that carries
a candidate column (``by``), so many candidates are scored in one pass; a
single synthetic table can be given a constant candidate with
``with_candidate``. Columns are chosen by the real table's types and must
exist on both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.functions.columns import (
    clean_double,
    shared_numeric_columns,
    shared_other_columns,
)
from tablesmith.functions.stats import grade, ks_p_value
from tablesmith.operators.ranks import auto_buckets, cumulative_counts, exact_quantile

CANDIDATE = "candidate_id"


def with_candidate(syn: DataFrame, name: str = "synthetic", by: str = CANDIDATE) -> DataFrame:
    return syn.withColumn(by, F.lit(name))


def numeric_long(df: DataFrame, cols: list[str], id_cols: list[str]) -> DataFrame:
    """Unpivot numeric columns into (id_cols..., column_name, value), NaN and null dropped."""
    wide = df.select(*id_cols, *[clean_double(df, c).alias(c) for c in cols])
    return wide.unpivot(id_cols, cols, "column_name", "value").filter(F.col("value").isNotNull())


def text_long(df: DataFrame, cols: list[str], id_cols: list[str]) -> DataFrame:
    """Unpivot columns as exact text into (id_cols..., column_name, value), nulls dropped."""
    wide = df.select(*id_cols, *[F.col(c).cast("string").alias(c) for c in cols])
    return wide.unpivot(id_cols, cols, "column_name", "value").filter(F.col("value").isNotNull())


def _largest_gaps(real: DataFrame, syn: DataFrame, by: str, keys: list[str], b: int) -> DataFrame:
    """(by, keys..., ks_statistic, n_real, n_syn) from long tables of (keys..., value) and (by, keys..., value).

    D is exact. Both sides are reduced to distinct (column, value, count) rows;
    the real running count R(x) is computed once per column over the merged
    value points, and each candidate's running count S(x) over its own
    points. Between two consecutive synthetic values S is constant and R only
    grows, so the largest gap is found at synthetic points: |R(x) - S(x)| and
    |R(x-) - S(x-)|. Real values are never copied per candidate.
    """
    rc = real.groupBy(*keys, "value").agg(F.count("*").alias("rc"))
    sc = syn.groupBy(by, *keys, "value").agg(F.count("*").alias("sc"))
    n_real = rc.groupBy(*keys).agg(F.sum("rc").alias("n_real"))
    n_syn = sc.groupBy(by, *keys).agg(F.sum("sc").alias("n_syn"))

    points = (
        rc.unionByName(sc.select(*keys, "value", F.lit(0).cast("bigint").alias("rc")))
        .groupBy(*keys, "value")
        .agg(F.sum("rc").alias("rc"))
    )
    points = cumulative_counts(points, keys, "value", "rc", "r_cum", b)
    x = sc.join(points, on=[*keys, "value"], how="inner")
    x = cumulative_counts(x, [by, *keys], "value", "sc", "s_cum", b)
    x = x.join(n_real, on=keys, how="inner").join(n_syn, on=[by, *keys], how="inner")
    fr = F.col("r_cum") / F.col("n_real")
    fr_before = (F.col("r_cum") - F.col("rc")) / F.col("n_real")
    fs = F.col("s_cum") / F.col("n_syn")
    fs_before = (F.col("s_cum") - F.col("sc")) / F.col("n_syn")
    gap = F.greatest(F.abs(fr - fs), F.abs(fr_before - fs_before))
    return x.groupBy(by, *keys).agg(
        F.max(gap).alias("ks_statistic"),
        F.first("n_real").alias("n_real"),
        F.first("n_syn").alias("n_syn"),
    )


def ks_test(real: DataFrame, syn: DataFrame, by: str = CANDIDATE, buckets: int | None = None) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov test per candidate and shared numeric column.

    ``buckets`` splits each running sum into that many ranges (default: one per two
    million input rows).
    """
    cols = shared_numeric_columns(real, syn, exclude=(by,))
    d = _largest_gaps(numeric_long(real, cols, []), numeric_long(syn, cols, [by]), by, ["column_name"], buckets or auto_buckets(real, syn))
    p = ks_p_value(F.col("ks_statistic"), F.col("n_real"), F.col("n_syn"))
    return d.select(
        by,
        "column_name",
        F.col("n_real").cast("bigint"),
        F.col("n_syn").cast("bigint"),
        "ks_statistic",
        p.alias("p_value"),
    ).withColumn("similar", F.col("p_value") > F.lit(0.05))


def ks_by_group(real: DataFrame, syn: DataFrame, group: str, by: str = CANDIDATE, buckets: int | None = None) -> DataFrame:
    """KS statistic per candidate, group and numeric column; null where either side has no value.

    Every group of the real table is listed for every candidate, so one that a candidate
    lacks still shows.
    """
    cols = shared_numeric_columns(real, syn, exclude=(by,))
    keys = [group, "column_name"]
    rl, sl = numeric_long(real, cols, [group]), numeric_long(syn, cols, [by, group])
    gaps = _largest_gaps(rl, sl, by, keys, buckets or auto_buckets(real, syn)).select(by, *keys, "ks_statistic")
    names = F.array(*[F.lit(r[0]) for r in syn.select(by).distinct().collect()])
    n_real = rl.groupBy(*keys).agg(F.count("*").alias("n_real")).withColumn(by, F.explode(names))
    n_syn = sl.groupBy(by, *keys).agg(F.count("*").alias("n_syn"))
    both = n_real.join(n_syn, [by, *keys], "full").join(gaps, [by, *keys], "left")
    return both.select(by, *keys, F.coalesce("n_real", F.lit(0)).alias("n_real"), F.coalesce("n_syn", F.lit(0)).alias("n_syn"), "ks_statistic")


def approx_ks_test(real: DataFrame, syn: DataFrame, by: str = CANDIDATE, grid: int = 1000) -> DataFrame:
    """Kolmogorov-Smirnov distance estimated from quantile sketches.

    Each side of each column is summarised by ``grid + 1`` approximate
    quantiles (relative rank error 1e-4), one aggregation pass per side with no
    sort. Both distribution functions are evaluated at every sketch point of
    either side; the estimate of D is off by at most about 1 / grid plus the
    sketch error. Counts are exact.
    """
    cols = shared_numeric_columns(real, syn, exclude=(by,))
    probs = [i / grid for i in range(grid + 1)]
    rl = numeric_long(real, cols, [])
    sl = numeric_long(syn, cols, [by])
    rq = rl.groupBy("column_name").agg(
        F.count("*").alias("n_real"),
        F.percentile_approx("value", probs, 10000).alias("rq"),
    )
    sq = sl.groupBy(by, "column_name").agg(
        F.count("*").alias("n_syn"),
        F.percentile_approx("value", probs, 10000).alias("sq"),
    )
    x = sq.join(rq, on="column_name", how="inner")
    g = float(grid)

    def cdf(arr: str, v: Column) -> Column:
        return F.size(F.filter(arr, lambda q: q <= v)).cast("double") / F.lit(g + 1.0)

    pts = F.array_union(F.col("rq"), F.col("sq"))
    d = F.array_max(F.transform(pts, lambda v: F.abs(cdf("rq", v) - cdf("sq", v))))
    out = x.select(
        by,
        "column_name",
        F.col("n_real").cast("bigint"),
        F.col("n_syn").cast("bigint"),
        d.alias("ks_statistic"),
    )
    return out.withColumn("p_value", ks_p_value(F.col("ks_statistic"), F.col("n_real"), F.col("n_syn"))).withColumn(
        "similar", F.col("p_value") > F.lit(0.05)
    )


def _pair_cells(df: DataFrame, cols: list[str], group: list[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair, pairwise-complete rows, null if undefined."""
    clean = df.select(*group, *[clean_double(df, c).alias(c) for c in cols])
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            tag = f"{i}_{cols.index(b)}"
            if a == b:
                aggs.append(F.regr_count(F.col(a), F.col(a)).alias(f"n_{tag}"))
                aggs.append(F.regr_sxx(F.col(a), F.col(a)).alias(f"sxx_{tag}"))
            else:
                aggs.append(F.regr_count(F.col(b), F.col(a)).alias(f"n_{tag}"))
                aggs.append(F.regr_sxy(F.col(b), F.col(a)).alias(f"sxy_{tag}"))
                aggs.append(F.regr_sxx(F.col(b), F.col(a)).alias(f"sxx_{tag}"))
                aggs.append(F.regr_syy(F.col(b), F.col(a)).alias(f"syy_{tag}"))
    wide = clean.groupBy(*group).agg(*aggs) if group else clean.agg(*aggs)
    cells = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            tag = f"{lo}_{hi}"
            if i == j:
                corr = F.when((F.col(f"n_{tag}") >= 2) & (F.col(f"sxx_{tag}") > 0), F.lit(1.0))
            else:
                den = F.sqrt(F.col(f"sxx_{tag}") * F.col(f"syy_{tag}"))
                corr = F.when(
                    (F.col(f"n_{tag}") >= 2) & (den > 0),
                    F.try_divide(F.col(f"sxy_{tag}"), den),
                )
            cells.append(
                F.struct(
                    F.lit(a).alias("column_a"),
                    F.lit(b).alias("column_b"),
                    corr.cast("double").alias("correlation"),
                )
            )
    return wide.select(*group, F.inline(F.array(*cells)))


def correlation_matrices(real: DataFrame, syn: DataFrame, by: str = CANDIDATE) -> DataFrame:
    """Pearson matrices (k * k cells) of the shared numeric columns, for the real side and each candidate."""
    cols = shared_numeric_columns(real, syn, exclude=(by,))
    if len(cols) < 2:
        raise ValueError("correlation matrices need at least two shared numeric columns")
    r = _pair_cells(real, cols, []).select(F.lit("real").alias("side"), "column_a", "column_b", "correlation")
    s = _pair_cells(syn, cols, [by]).select(F.col(by).alias("side"), "column_a", "column_b", "correlation")
    return r.unionByName(s)


def correlation_similarity(real: DataFrame, syn: DataFrame, by: str = CANDIDATE) -> DataFrame:
    """How well each candidate keeps the real correlation structure.

    similarity: Pearson correlation between the upper-triangle cells of the
    two matrices. mean_abs_difference: mean absolute cell difference over all
    k * k cells. Null when a cell it uses is null, or with fewer than two columns.
    """
    cols = shared_numeric_columns(real, syn, exclude=(by,))
    cands = syn.select(by).distinct()
    if len(cols) < 2:
        return cands.select(by, F.lit(None).cast("double").alias("similarity"),
                            F.lit(None).cast("double").alias("mean_abs_difference"))
    k = len(cols)
    order = {c: i for i, c in enumerate(cols)}
    r = _pair_cells(real, cols, []).select("column_a", "column_b", F.col("correlation").alias("rv"))
    s = _pair_cells(syn, cols, [by]).select(by, "column_a", "column_b", F.col("correlation").alias("sv"))
    idx = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    x = s.join(F.broadcast(r), on=["column_a", "column_b"], how="inner")
    upper = F.element_at(idx, F.col("column_a")) < F.element_at(idx, F.col("column_b"))
    u = F.when(upper, F.lit(1)).otherwise(F.lit(0))
    rv, sv = F.col("rv"), F.col("sv")
    agg = x.groupBy(by).agg(
        F.sum(F.when(upper & (rv.isNull() | sv.isNull()), 1).otherwise(0)).alias("upper_nulls"),
        F.sum(F.when(rv.isNull() | sv.isNull(), 1).otherwise(0)).alias("all_nulls"),
        F.sum(F.abs(rv - sv)).alias("abs_sum"),
        F.sum(u).alias("m"),
        F.sum(F.when(upper, rv)).alias("sr"),
        F.sum(F.when(upper, sv)).alias("ss"),
        F.sum(F.when(upper, rv * rv)).alias("srr"),
        F.sum(F.when(upper, sv * sv)).alias("sss"),
        F.sum(F.when(upper, rv * sv)).alias("srs"),
    )
    m = F.col("m").cast("double")
    cov = F.col("srs") - F.col("sr") * F.col("ss") / m
    var_r = F.col("srr") - F.col("sr") * F.col("sr") / m
    var_s = F.col("sss") - F.col("ss") * F.col("ss") / m
    den = F.sqrt(var_r * var_s)
    sim = F.when(
        (F.col("upper_nulls") == 0) & (m >= 2) & (var_r > 1e-15) & (var_s > 1e-15),
        F.try_divide(cov, den),
    )
    mad = F.when(F.col("all_nulls") == 0, F.col("abs_sum") / F.lit(float(k * k)))
    return agg.select(by, sim.cast("double").alias("similarity"), mad.cast("double").alias("mean_abs_difference"))


def numeric_drift(real: DataFrame, syn: DataFrame, by: str = CANDIDATE, buckets: int | None = None) -> DataFrame:
    """Per candidate and shared numeric column: both sides' mean and sample deviation, and the
    absolute differences of mean, deviation and exact median."""
    cols = shared_numeric_columns(real, syn, exclude=(by,))
    rl = numeric_long(real, cols, [])
    sl = numeric_long(syn, cols, [by])
    rm = rl.groupBy("column_name").agg(F.avg("value").alias("real_mean"), F.stddev_samp("value").alias("real_std"))
    sm = sl.groupBy(by, "column_name").agg(F.avg("value").alias("syn_mean"), F.stddev_samp("value").alias("syn_std"))
    b = buckets or auto_buckets(real, syn)
    rmed = exact_quantile(rl, ["column_name"], "value", 0.5, "real_median", b)
    smed = exact_quantile(sl, [by, "column_name"], "value", 0.5, "syn_median", b)
    x = (
        sm.join(rm, on="column_name", how="inner")
        .join(smed, on=[by, "column_name"], how="left")
        .join(rmed, on="column_name", how="left")
    )
    return x.select(
        by,
        "column_name",
        "real_mean",
        "syn_mean",
        "real_std",
        "syn_std",
        F.abs(F.col("real_mean") - F.col("syn_mean")).alias("mean_diff"),
        F.abs(F.col("real_std") - F.col("syn_std")).alias("std_diff"),
        F.abs(F.col("real_median") - F.col("syn_median")).alias("median_diff"),
    )


def categorical_drift(real: DataFrame, syn: DataFrame, by: str = CANDIDATE, eps: float = 1e-10) -> DataFrame:
    """Jensen-Shannon divergence (nats), category overlap and distinct counts per candidate and
    shared non-numeric column. Values compare as exact text; nulls are dropped.

    Shares get ``eps`` added over the union of both sides' categories and are
    renormalized. Real category counts are replicated once per candidate
    (never per synthetic row), then outer-joined with the candidate's counts.
    """
    cols = shared_other_columns(real, syn, exclude=(by,))
    rc = text_long(real, cols, []).groupBy("column_name", "value").agg(F.count("*").alias("rcount"))
    sc = text_long(syn, cols, [by]).groupBy(by, "column_name", "value").agg(F.count("*").alias("scount"))
    cand_cols = sc.select(by, "column_name").distinct()
    rep = rc.join(cand_cols, on="column_name", how="inner")
    x = rep.join(sc, on=[by, "column_name", "value"], how="full_outer").fillna(0, subset=["rcount", "scount"])
    totals = x.groupBy(by, "column_name").agg(
        F.sum("rcount").alias("nr"),
        F.sum("scount").alias("ns"),
        F.count("*").alias("union_n"),
        F.sum(F.when((F.col("rcount") > 0) & (F.col("scount") > 0), 1).otherwise(0)).alias("shared_n"),
        F.sum(F.when(F.col("rcount") > 0, 1).otherwise(0)).alias("real_categories"),
        F.sum(F.when(F.col("scount") > 0, 1).otherwise(0)).alias("syn_categories"),
    )
    x = x.join(totals, on=[by, "column_name"], how="inner")
    z = F.lit(1.0) + F.col("union_n") * F.lit(eps)
    p = (F.col("rcount") / F.col("nr") + F.lit(eps)) / z
    q = (F.col("scount") / F.col("ns") + F.lit(eps)) / z
    m = (p + q) / F.lit(2.0)
    term = F.lit(0.5) * p * F.log(p / m) + F.lit(0.5) * q * F.log(q / m)
    js = x.groupBy(by, "column_name").agg(
        F.sum(term).alias("js_divergence"),
        F.first("shared_n").alias("shared_n"),
        F.first("union_n").alias("union_n"),
        F.first("real_categories").alias("real_categories"),
        F.first("syn_categories").alias("syn_categories"),
    )
    return js.select(
        by,
        "column_name",
        "js_divergence",
        (F.col("shared_n") / F.col("union_n")).alias("overlap"),
        F.col("real_categories").cast("bigint"),
        F.col("syn_categories").cast("bigint"),
    )


def statistical_scores(real: DataFrame, syn: DataFrame, by: str = CANDIDATE, tests: DataFrame | None = None, similarity: DataFrame | None = None) -> DataFrame:
    """Unrounded statistical component per candidate: ks, correlation and their mean.

    ks = 100 x share of compared columns that are similar (50 if none);
    correlation = max(0, 100 x similarity), 0 if undefined, 50 with fewer
    than two shared numeric columns; statistical = their mean. ``tests`` and ``similarity``
    are the results of ``ks_test`` and ``correlation_similarity``, if they are at hand.
    """
    k = len(shared_numeric_columns(real, syn, exclude=(by,)))
    cands = syn.select(by).distinct()
    ks = (tests if tests is not None else ks_test(real, syn, by)).groupBy(by).agg(
        F.count("*").alias("compared"),
        F.sum(F.when(F.col("similar"), 1).otherwise(0)).alias("n_similar"),
    )
    x = cands.join(ks, on=by, how="left")
    ks_score = F.when(F.coalesce(F.col("compared"), F.lit(0)) > 0, F.lit(100.0) * F.col("n_similar") / F.col("compared"))
    x = x.withColumn("_ks", F.coalesce(ks_score, F.lit(50.0)))
    if k < 2:
        x = x.withColumn("_corr", F.lit(50.0))
    else:
        sim = (similarity if similarity is not None else correlation_similarity(real, syn, by)).select(by, "similarity")
        x = x.join(sim, on=by, how="left").withColumn(
            "_corr", F.coalesce(F.greatest(F.lit(0.0), F.lit(100.0) * F.col("similarity")), F.lit(0.0))
        )
    stat = (F.col("_ks") + F.col("_corr")) / F.lit(2.0)
    return x.select(by, F.col("_ks").alias("ks"), F.col("_corr").alias("correlation"), stat.alias("statistical"))


def quick_score(real: DataFrame, syn: DataFrame, by: str = CANDIDATE) -> DataFrame:
    """Statistical score per candidate rounded to two places, graded on the unrounded value."""
    s = statistical_scores(real, syn, by)
    return s.select(
        by,
        F.round("ks", 2).alias("ks_score"),
        F.round("correlation", 2).alias("correlation_score"),
        F.round("statistical", 2).alias("statistical_score"),
        grade(F.col("statistical")).alias("grade"),
    )


def rank_quick(real: DataFrame, syn: DataFrame, by: str = CANDIDATE) -> DataFrame:
    """Candidates ranked by unrounded statistical score, ties by candidate name; rank 1 is best."""
    from pyspark.sql import Window

    s = statistical_scores(real, syn, by)
    w = Window.orderBy(F.desc("statistical"), F.asc(by))
    return s.select(
        F.row_number().over(w).cast("bigint").alias("rank"),
        by,
        F.round("statistical", 2).alias("statistical_score"),
        grade(F.col("statistical")).alias("grade"),
    ).withColumn("is_best", F.col("rank") == 1)


def drift_by_group(
    real: DataFrame, syn: DataFrame, group: str, cols: list[str], by: str = CANDIDATE
) -> DataFrame:
    """Per candidate, group value and column: value counts and means on both sides, and their gap.

    Real statistics are computed once per (group, column) and joined to each
    candidate's; groups seen on only one side keep a zero count there.
    """
    rl = numeric_long(real, cols, [group])
    sl = numeric_long(syn, cols, [by, group])
    r = rl.groupBy(group, "column_name").agg(F.count("*").alias("real_count"), F.avg("value").alias("real_mean"))
    s = sl.groupBy(by, group, "column_name").agg(F.count("*").alias("syn_count"), F.avg("value").alias("syn_mean"))
    cand_cols = syn.select(by).distinct().select(by, F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"))
    r_rep = r.join(cand_cols, on="column_name", how="inner")
    x = r_rep.join(s, on=[by, group, "column_name"], how="full_outer")
    return x.select(
        by,
        group,
        "column_name",
        F.coalesce(F.col("real_count"), F.lit(0)).cast("bigint").alias("real_count"),
        F.coalesce(F.col("syn_count"), F.lit(0)).cast("bigint").alias("syn_count"),
        "real_mean",
        "syn_mean",
        F.abs(F.col("real_mean") - F.col("syn_mean")).alias("mean_diff"),
    )


def null_rate_drift(real: DataFrame, syn: DataFrame, by: str = CANDIDATE) -> DataFrame:
    """Per candidate and column present on both sides: the share of missing values (null,
    or NaN for floating columns) on each side and the absolute gap. One aggregation per side."""
    from tablesmith.functions.columns import missing

    cols = [c for c in real.columns if c in syn.columns and c != by]

    def rates(df: DataFrame, group: list[str]) -> DataFrame:
        aggs = [F.avg(F.when(missing(df, c), 1.0).otherwise(0.0)).alias(c) for c in cols]
        wide = df.groupBy(*group).agg(*aggs) if group else df.agg(*aggs)
        return wide.unpivot(group, cols, "column_name", "rate")

    r = rates(real, []).withColumnRenamed("rate", "real_null_rate")
    s = rates(syn, [by]).withColumnRenamed("rate", "syn_null_rate")
    x = s.join(F.broadcast(r), on="column_name", how="inner")
    return x.select(
        by, "column_name", "real_null_rate", "syn_null_rate",
        F.abs(F.col("real_null_rate") - F.col("syn_null_rate")).alias("null_rate_gap"),
    )
