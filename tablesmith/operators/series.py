"""Synthetic time series whose columns move together.

Each column has a linear trend and a daily (or other) cycle. What is left of all columns at one
step depends on what was left at the step before, by a first-order vector autoregression, so a
push to one column reaches the others as it does in the real series.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.operators.synth import from_numeric, numeric_view
from tablesmith.sources.tables import ensure_checkpoint_dir

_MICROS = 1_000_000
#: Parts of a cycle with a mean of their own, steps that one task makes at a time, and steps that share a random stream.
CYCLE_PARTS = 1440
_BLOCK = 4096
#: Largest pull of one step on the next, so that a sampled series cannot run away.
_MOST_PULL = 0.999


@dataclass
class SeriesModel:
    """A fitted series: one entry per column, cycle means by part, and how steps follow each other."""

    time: tuple[str, T.DataType]
    columns: list[tuple[str, T.DataType]]
    step: int
    period: int
    last: int
    slope: np.ndarray
    start: np.ndarray
    cycle: np.ndarray
    pull: np.ndarray
    noise: np.ndarray


def _units(kind: T.DataType, seconds: int) -> float:
    """A number of seconds as days for dates and as microseconds for timestamps."""
    return seconds / 86400 if isinstance(kind, T.DateType) else float(seconds * _MICROS)


def _part(t, period: int, parts: int):
    return F.floor(F.pmod(t, F.lit(period)) * parts / period).cast("int")


def fit_series(df: DataFrame, time: str, columns: list[str], step_seconds: int, period: int) -> SeriesModel:
    """Fit the numeric ``columns`` over steps of ``step_seconds`` and a cycle of ``period`` steps.

    Rows of one step are averaged first. Missing values and gaps count for nothing. What returns
    to the caller depends on the number of columns and of cycle parts alone.
    """
    ensure_checkpoint_dir(df.sparkSession)
    k, parts = len(columns), min(period, CYCLE_PARTS)
    at = F.floor(numeric_view(df, time) / F.lit(_units(df.schema[time].dataType, step_seconds)))
    y = [F.col(f"y{i}") for i in range(k)]
    steps = df.select(at.alias("t"), *(numeric_view(df, c).alias(f"y{i}") for i, c in enumerate(columns))).where("t is not null")
    steps = steps.groupBy("t").agg(*(F.avg(c).alias(f"y{i}") for i, c in enumerate(y))).checkpoint()
    line = steps.agg(F.max("t"), F.min("t"), *(f(c, "t") for c in y for f in (F.regr_slope, F.regr_intercept)), *(F.avg(c) for c in y)).first()
    slope = np.array([line[2 + 2 * i] or 0.0 for i in range(k)])
    start = np.array([line[3 + 2 * i] if line[3 + 2 * i] is not None else line[2 + 2 * k + i] or 0.0 for i in range(k)])
    flat = steps.select("t", _part(F.col("t"), period, parts).alias("part"), *((c - F.col("t") * float(slope[i]) - float(start[i])).alias(f"y{i}") for i, c in enumerate(y)))
    cycle = np.zeros((parts, k))
    for r in flat.groupBy("part").agg(*(F.avg(c) for c in y)).collect():
        cycle[r["part"]] = [v or 0.0 for v in r[1:]]
    means = [F.element_at(F.lit(np.ascontiguousarray(cycle[:, i])), F.col("part") + 1) for i in range(k)]
    rest = flat.select("t", *((c - means[i]).alias(f"y{i}") for i, c in enumerate(y)))
    before = rest.select((F.col("t") + 1).alias("t"), *(c.alias(f"x{i}") for i, c in enumerate(y)))
    pairs = [(i, j) for i in range(k) for j in range(k)]
    same = rest.agg(F.lit(0), *(F.covar_pop(f"y{i}", f"y{j}") for i, j in pairs)).first()[1:]
    next_ = rest.join(before, "t").agg(F.lit(0), *(F.covar_pop(f"y{i}", f"x{j}") for i, j in pairs)).first()[1:]
    together, following = (np.array([v or 0.0 for v in row], float).reshape(k, k) for row in (same, next_))
    pull = following @ np.linalg.pinv(together, hermitian=True)
    most = max(abs(np.linalg.eigvals(pull)), default=0.0)
    pull = pull * min(1.0, _MOST_PULL / most) if most else pull
    w, v = np.linalg.eigh(together - pull @ together @ pull.T)
    return SeriesModel(
        (time, df.schema[time].dataType), [(c, df.schema[c].dataType) for c in columns], step_seconds, period, line[0] if line[0] is not None else -1, slope, start, cycle, pull, v * np.sqrt(np.clip(w, 0, None))
    )


def _blocks(model: SeriesModel, seed: int, n: int):
    """Blocks of steps. Each starts early enough to forget how it started, from the same draws as the block before."""
    k = len(model.columns)
    most = min(_MOST_PULL, max(abs(np.linalg.eigvals(model.pull)), default=0.0))
    warm = math.ceil(math.log(1e-6) / math.log(most) / _BLOCK) if most > 0 else 0

    def draws(block: int) -> np.ndarray:
        return np.random.default_rng([seed & (2**63 - 1), block + warm]).standard_normal((_BLOCK, k)) @ model.noise.T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column(0).to_pylist():
                noise = np.concatenate([draws(b) for b in range(block - warm, block + 1)])
                state, out = np.zeros(k), np.empty_like(noise)
                for i, e in enumerate(noise):
                    out[i] = state = model.pull @ state + e
                row = np.arange(block * _BLOCK, min(n, (block + 1) * _BLOCK))
                columns = out[-_BLOCK:][: len(row)].T
                yield pa.RecordBatch.from_arrays([pa.array(row), *map(pa.array, columns)], ["row", *(f"r{i}" for i in range(k))])

    return run


def sample_series(model: SeriesModel, spark: SparkSession, n: int, seed: int, row_number: str | None = None) -> DataFrame:
    """The n steps after the fitted series, one row each. ``row_number`` names a further column with 0 .. n-1."""
    k, parts, blocks = len(model.columns), len(model.cycle), -(-n // _BLOCK)
    schema = ", ".join(["row bigint", *(f"r{i} double" for i in range(k))])
    rows = spark.range(0, blocks, 1, max(1, min(blocks, max(spark.sparkContext.defaultParallelism, blocks // 64)))).mapInArrow(_blocks(model, seed, n), schema)
    t = F.col("row") + F.lit(model.last + 1)
    part = _part(t, model.period, parts)
    name, kind = model.time
    out = [F.col("row").alias(row_number)] if row_number else []
    out.append(from_numeric(t * F.lit(_units(kind, model.step)), kind).alias(name))
    for i, (c, kind) in enumerate(model.columns):
        mean = F.element_at(F.lit(np.ascontiguousarray(model.cycle[:, i])), part + 1)
        out.append(from_numeric(F.lit(float(model.start[i])) + t * float(model.slope[i]) + mean + F.col(f"r{i}"), kind).alias(c))
    return rows.select(*out)
