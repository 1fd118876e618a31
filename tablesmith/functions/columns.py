"""Type-aware column helpers shared by every operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)
FLOATING_TYPES = (T.FloatType, T.DoubleType)
TEMPORAL_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)


def dtype(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(dtype(df, name), NUMERIC_TYPES)


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(dtype(df, name), FLOATING_TYPES)


def is_temporal(df: DataFrame, name: str) -> bool:
    return isinstance(dtype(df, name), TEMPORAL_TYPES)


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def shared_numeric_columns(real: DataFrame, syn: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Numeric columns of the real table that the synthetic table also has."""
    other = set(syn.columns)
    return [c for c in numeric_columns(real, exclude) if c in other]


def shared_other_columns(real: DataFrame, syn: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Non-numeric columns of the real table that the synthetic table also has."""
    other = set(syn.columns)
    return [
        f.name
        for f in real.schema.fields
        if not isinstance(f.dataType, NUMERIC_TYPES) and f.name in other and f.name not in exclude
    ]


def missing(df: DataFrame, name: str) -> Column:
    """True where a value is null, or NaN for floating columns."""
    c = F.col(name)
    if is_floating(df, name):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(df: DataFrame, name: str) -> Column:
    return ~missing(df, name)


def clean_double(df: DataFrame, name: str) -> Column:
    """The column as a double with NaN turned into null."""
    c = F.col(name)
    if is_floating(df, name):
        return F.when(~F.isnan(c), c.cast("double"))
    return c.cast("double")


def to_number(df: DataFrame, name: str) -> Column:
    """A numeric view of numeric, date and timestamp columns (days or seconds since the epoch)."""
    t = dtype(df, name)
    c = F.col(name)
    if isinstance(t, T.DateType):
        return F.datediff(c, F.lit("1970-01-01").cast("date")).cast("double")
    if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
        return (
            F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c.cast("timestamp_ntz"))
            / 1e6
        )
    return clean_double(df, name)


def count_if(cond: Column) -> Column:
    """Rows where cond is true; a null condition does not count."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")
