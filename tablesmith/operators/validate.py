"""Rule checks over whole tables.

Row rules (bounds, ranges, ratios, comparisons, custom predicates) are all
evaluated in one aggregation pass. Order rules use a bucketed ``lag`` so no
window holds the whole table in one task; uniqueness is a grouped count.

A rule result is ``(rule, column_name, checked, violations, valid)``. Where a
missing value must fail, it is tested explicitly: Spark's ``NaN >= 0`` is true.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.errors import (
    AnalysisException,
    ArithmeticException,
    ArrayIndexOutOfBoundsException,
    DateTimeException,
    IllegalArgumentException,
    NumberFormatException,
    ParseException,
    SparkRuntimeException,
)
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tablesmith.functions.columns import count_if, is_floating, missing
from tablesmith.operators.ranks import auto_buckets, stored_ranges


@dataclass(frozen=True)
class Rule:
    """A named check over a table, optionally with a repair.

    kind: range | non_negative | ratio | increasing | unique | greater |
    at_most | not_null | custom.
    """

    kind: str
    column: str
    name: str = ""
    lo: float | None = None
    hi: float | None = None
    other: str | None = None
    empty_ok: bool = False
    sql: str | None = None
    repair: object | None = field(default=None, compare=False)

    @property
    def rule_name(self) -> str:
        return self.name or self.kind


def _nan_safe_gt(df: DataFrame, name: str) -> Column:
    """``name > 0`` that is false for NaN and null."""
    c = F.col(name)
    cond = c > 0
    if is_floating(df, name):
        cond = cond & ~F.isnan(c)
    return F.coalesce(cond, F.lit(False))


def row_rule_exprs(df: DataFrame, rule: Rule) -> tuple[Column, Column]:
    """(checked, violations) aggregate expressions of a row rule."""
    cols = set(df.columns)
    total = F.count(F.lit(1)).cast("bigint")
    c = F.col(rule.column) if rule.column in cols else None
    if rule.kind == "range":
        bad = missing(df, rule.column)
        if rule.lo is not None:
            bad = bad | (c < F.lit(rule.lo))
        if rule.hi is not None:
            bad = bad | (c > F.lit(rule.hi))
        return total, count_if(bad)
    if rule.kind == "non_negative":
        return total, count_if(missing(df, rule.column) | (c < 0))
    if rule.kind == "not_null":
        return total, count_if(missing(df, rule.column))
    if rule.kind == "ratio":
        eligible = _nan_safe_gt(df, rule.other)
        ratio = F.try_divide(c, F.col(rule.other))
        bad = missing(df, rule.column) | (ratio < F.lit(rule.lo)) | (ratio > F.lit(rule.hi))
        return count_if(eligible), count_if(eligible & bad)
    if rule.kind in ("greater", "at_most"):
        if rule.column not in cols or rule.other not in cols:
            return total, F.lit(0).cast("bigint")
        a, b = F.col(rule.column), F.col(rule.other)
        ok = (a > b) if rule.kind == "greater" else (a <= b)
        bad = missing(df, rule.column) | missing(df, rule.other) | ~F.coalesce(ok, F.lit(False))
        return total, count_if(bad)
    if rule.kind == "custom":
        return total, count_if(~F.coalesce(F.expr(rule.sql), F.lit(False)))
    raise ValueError(f"not a row rule: {rule.kind}")


ROW_KINDS = {"range", "non_negative", "not_null", "ratio", "greater", "at_most", "custom"}


def _result(rule: Rule, checked: Column, violations: Column) -> Column:
    if rule.kind == "ratio":
        valid = F.when(checked > 0, violations == 0).otherwise(F.lit(rule.empty_ok))
    else:
        valid = violations == 0
    return F.struct(
        F.lit(rule.rule_name).alias("rule"),
        F.lit(rule.column).alias("column_name"),
        checked.alias("checked"),
        violations.alias("violations"),
        valid.alias("valid"),
    )


def run_row_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """All row rules in one scan: one result row per rule."""
    rules = list(rules)
    aggs = []
    for i, r in enumerate(rules):
        checked, bad = row_rule_exprs(df, r)
        aggs += [checked.alias(f"c{i}"), bad.alias(f"v{i}")]
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[_result(r, F.col(f"c{i}"), F.col(f"v{i}")) for i, r in enumerate(rules)])))


def _order_bucket(df: DataFrame, order_cols: Sequence[str], buckets: int) -> DataFrame:
    """Add ``_bk``, a bucket id whose order agrees with ``order_cols``.

    Stored order (``_file``, ``_pos``) is cut into fixed runs of positions;
    any other order is range-partitioned, so tied rows share a bucket.
    """
    first = order_cols[0]
    if first == "_file" and len(order_cols) > 1:
        run = 1 << 20
        return df.withColumn("_bk", F.struct(F.col("_file").alias("f"), F.floor(F.col(order_cols[1]) / run).alias("r")))
    if buckets <= 1:
        return df.withColumn("_bk", F.lit(0))
    return stored_ranges(df, buckets, order_cols, "_bk")


def descents(df: DataFrame, column: str, order_cols: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Per row: whether it breaks a never-decreasing order.

    A row fails if its value is missing, or if the previous row's value (in
    ``order_cols`` order) is present and greater. Returns ``df`` with a
    boolean ``_descends``. The previous row of a bucket's first row comes from
    a small table of each bucket's last value.
    """
    b = buckets or auto_buckets(df)
    x = _order_bucket(df, list(order_cols), b)
    ordering = [F.col(c) for c in order_cols]
    w = Window.partitionBy("_bk").orderBy(*ordering)
    x = x.withColumn("_prev", F.lag(column).over(w)).withColumn("_rn", F.row_number().over(w))
    if b <= 1 and not (order_cols[0] == "_file" and len(order_cols) > 1):
        x = x.withColumn("_bucket_prev", F.lit(None).cast(df.schema[column].dataType))
    else:
        key = F.struct(*ordering)
        last = x.groupBy("_bk").agg(F.max_by(F.col(column), key).alias("_last"))
        prev_bucket = last.select("_bk", F.lag("_last").over(Window.orderBy("_bk")).alias("_bucket_prev"))
        x = x.join(prev_bucket, on="_bk", how="left")
    prev = F.when(F.col("_rn") == 1, F.col("_bucket_prev")).otherwise(F.col("_prev"))
    value = F.col(column)
    bad = missing(df, column) | (prev.isNotNull() & (prev > value))
    return x.withColumn("_descends", F.coalesce(bad, F.lit(False))).drop("_bk", "_prev", "_rn", "_bucket_prev")


def check_monotonic(df: DataFrame, column: str, order_cols: Sequence[str], name: str = "increasing") -> DataFrame:
    x = descents(df.select(*{column, *order_cols}), column, order_cols)
    return x.agg(
        F.lit(name).alias("rule"),
        F.lit(column).alias("column_name"),
        F.count(F.lit(1)).cast("bigint").alias("checked"),
        count_if(F.col("_descends")).alias("violations"),
    ).withColumn("valid", F.col("violations") == 0)


def unique_counts(df: DataFrame, column: str) -> DataFrame:
    """checked, distinct_values (a null counted as one value) and surplus rows of a column."""
    agg = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("checked"),
        F.count_distinct(F.col(column)).cast("bigint").alias("_d"),
        F.max(F.when(F.col(column).isNull(), 1).otherwise(0)).alias("_null"),
    )
    return agg.select(
        "checked",
        (F.col("_d") + F.coalesce(F.col("_null"), F.lit(0))).cast("bigint").alias("distinct_values"),
    ).withColumn("violations", F.col("checked") - F.col("distinct_values")).withColumn(
        "valid", F.col("violations") == 0
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    return unique_counts(df, column).select("checked", "distinct_values", "violations", "valid")


#: What Spark raises for an expression that does not fit the table or one of its values.
RULE_ERRORS = (AnalysisException, ParseException, ArithmeticException, NumberFormatException, DateTimeException, IllegalArgumentException, ArrayIndexOutOfBoundsException, SparkRuntimeException)
_RESULT = "rule string, column_name string, checked bigint, violations bigint, valid boolean"


def _each_alone(evaluate: Callable[[list[Rule]], list[Row]], rules: Sequence[Rule]) -> list[Row]:
    """Evaluate all rules together, or one by one if that fails; a rule that fails alone is invalid with null counts."""
    if not rules:
        return []
    try:
        return evaluate(list(rules))
    except RULE_ERRORS:
        if len(rules) > 1:
            return [row for rule in rules for row in _each_alone(evaluate, [rule])]
        return [Row(rule=rules[0].rule_name, column_name=rules[0].column, checked=None, violations=None, valid=False)]


def _has_columns(df: DataFrame, rule: Rule) -> bool:
    return rule.kind == "custom" or all(c in df.columns for c in (rule.column, rule.other) if c)


def validate_rules(df: DataFrame, rules: Sequence[Rule], order_cols: Sequence[str] | None = None) -> DataFrame:
    """Run every rule; one row per rule plus ``table_valid``, true only if all rules are valid.

    Row rules share one scan; each order rule and uniqueness rule adds its own. A rule
    whose column is missing, or that fails on a value, is invalid with null counts and does
    not stop the others.
    """

    def evaluate(some: list[Rule]) -> list[Row]:
        if not all(_has_columns(df, r) for r in some):
            raise AnalysisException("a rule names a column that the table does not have")
        if some[0].kind in ROW_KINDS:
            return run_row_rules(df, some).collect()
        rule = some[0]
        if rule.kind == "increasing":
            return check_monotonic(df, rule.column, order_cols, rule.rule_name).collect()
        counts = unique_counts(df, rule.column)
        return counts.select(F.lit(rule.rule_name).alias("rule"), F.lit(rule.column).alias("column_name"), "checked", "violations", "valid").collect()

    unknown = {r.kind for r in rules} - ROW_KINDS - {"increasing", "unique"}
    if unknown:
        raise ValueError(f"unknown rule kinds: {sorted(unknown)}")
    if not order_cols and any(r.kind == "increasing" for r in rules):
        raise ValueError("an order rule needs order_cols")
    rows = _each_alone(evaluate, [r for r in rules if r.kind in ROW_KINDS])
    for rule in rules:
        if rule.kind not in ROW_KINDS:
            rows += _each_alone(evaluate, [rule])
    found = df.sparkSession.createDataFrame([(r.rule, r.column_name, r.checked, r.violations, r.valid) for r in rows], _RESULT)
    return found.withColumn("table_valid", F.lit(all(r.valid for r in rows)))


def check_custom(df: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """User rules given as (name, SQL boolean expression), all in one scan.

    A row fails when the expression is false or null. A rule that is no boolean
    expression over the table, or that fails on a value, gives valid false and null
    violations without stopping the others.
    """
    total = df.count()
    custom = [Rule("custom", "", name=name, sql=sql) for name, sql in rules]
    rows = _each_alone(lambda some: run_row_rules(df, some).collect(), custom)
    return df.sparkSession.createDataFrame([(r.rule, total, r.violations, r.valid) for r in rows], "rule string, checked bigint, violations bigint, valid boolean")


def per_column(df: DataFrame, kind: str, columns: Sequence[str], bounds: dict | None = None) -> DataFrame:
    """A one-kind rule over several columns, in one scan: (column_name, checked, violations, valid)."""
    bounds = bounds or {}
    rules = [Rule(kind, c, lo=bounds.get(c, (None, None))[0], hi=bounds.get(c, (None, None))[1]) for c in columns]
    return run_row_rules(df, rules).select("column_name", "checked", "violations", "valid")


def check_bounds(df: DataFrame, bounds: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """Values strictly below the minimum and above the maximum, counted apart; null and NaN pass."""
    structs = []
    aggs = [F.count(F.lit(1)).cast("bigint").alias("checked")]
    for i, (c, (lo, hi)) in enumerate(bounds.items()):
        ok = ~missing(df, c)
        below = count_if(ok & (F.col(c) < F.lit(lo))) if lo is not None else F.lit(0).cast("bigint")
        above = count_if(ok & (F.col(c) > F.lit(hi))) if hi is not None else F.lit(0).cast("bigint")
        aggs += [below.alias(f"b{i}"), above.alias(f"a{i}")]
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("checked").alias("checked"),
                F.col(f"b{i}").alias("below_min"),
                F.col(f"a{i}").alias("above_max"),
                ((F.col(f"b{i}") == 0) & (F.col(f"a{i}") == 0)).alias("valid"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def check_categories(df: DataFrame, allowed: dict[str, Sequence[str]]) -> DataFrame:
    """Distinct non-null values outside each column's allowed list, with their row counts.

    The value counts are a grouped aggregation (partial counts before the
    shuffle), so a hot value costs one row per partition. An empty list turns
    the column's check off.
    """
    cols = [c for c, vals in allowed.items() if vals]
    if not cols:
        return df.sparkSession.createDataFrame([], "column_name string, value string, rows bigint")
    parts = []
    for c in cols:
        vals = list(allowed[c])
        outside = df.filter(F.col(c).isNotNull() & ~F.col(c).cast("string").isin(vals))
        parts.append(
            outside.groupBy(F.col(c).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .select(F.lit(c).alias("column_name"), "value", "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_ratio(df: DataFrame, num: str, den: str, bands: Sequence[tuple[str, float, float, bool]]) -> DataFrame:
    """num / den within a band on rows with den > 0, one row per (rule, lo, hi, empty_ok)."""
    rules = [Rule("ratio", num, name=n, lo=lo, hi=hi, other=den, empty_ok=ok) for n, lo, hi, ok in bands]
    return run_row_rules(df, rules).select("rule", F.col("checked").alias("eligible"), "violations", "valid")


def check_pair(df: DataFrame, kind: str, a: str, b: str) -> DataFrame:
    """``greater`` (a > b) or ``at_most`` (a <= b) on every row; missing values fail."""
    return run_row_rules(df, [Rule(kind, a, other=b)]).select("checked", "violations", "valid")


def validate_schema(df: DataFrame, template) -> DataFrame:
    """What a table lacks or breaks of a template: missing and extra columns, missing values
    in required columns, values outside their limits (missing ones pass) and unknown values.

    ``template`` is a ``tablesmith.plans.templates.Template``. One row per finding with
    violations > 0: (check_name, column_name, violations).
    """
    result = "check_name string, column_name string, violations bigint"
    expected = template.schema.names
    columns = [("missing_column", c, 1) for c in expected if c not in df.columns] + [("extra_column", c, 1) for c in df.columns if c not in expected]
    counts = {("null", c): missing(df, c) for c in template.required if c in df.columns}
    for c, (low, high) in template.limits.items():
        if c in df.columns:
            counts["below_min", c] = ~missing(df, c) & (F.col(c) < F.lit(low))
            counts["above_max", c] = ~missing(df, c) & (F.col(c) > F.lit(high))
    found = df.sparkSession.createDataFrame(columns, result)
    if counts:
        wide = df.agg(*[count_if(bad).alias(f"n{i}") for i, bad in enumerate(counts.values())])
        rows = [F.struct(F.lit(check).alias("check_name"), F.lit(c).alias("column_name"), F.col(f"n{i}").alias("violations")) for i, (check, c) in enumerate(counts)]
        found = found.union(wide.select(F.inline(F.array(*rows))))
    for c, values in template.allowed.items():
        if c in df.columns:
            unknown = df.where(F.col(c).isNotNull() & ~F.col(c).cast("string").isin(*values))
            found = found.union(unknown.agg(F.lit("unknown_category"), F.lit(c), F.count_distinct(c)))
    return found.where("violations > 0")
