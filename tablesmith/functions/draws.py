"""Keyed random draws.

Spark's ``rand(seed)`` depends on how rows are split into partitions, so every
draw here is a pure function of ``(seed, stream name, row key)``: a 64-bit
xxhash of the three, of which the low 52 bits give a uniform strictly inside
(0, 1). The same seed and row key give the same value on any cluster layout.
Give each draw in a row its own stream name so draws stay independent.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_BITS = 52
_MASK = (1 << _BITS) - 1
_SCALE = float(1 << _BITS)


def _keys(key: Sequence[Column] | Column) -> list[Column]:
    if isinstance(key, Column):
        return [key]
    return list(key)


def uniform(seed: int, stream: str, key: Sequence[Column] | Column) -> Column:
    """U(0, 1), open at both ends."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(stream), *_keys(key))
    return (h.bitwiseAND(F.lit(_MASK)).cast("double") + F.lit(0.5)) / F.lit(_SCALE)


def uniform_between(lo: float, hi: float, seed: int, stream: str, key) -> Column:
    return F.lit(float(lo)) + F.lit(float(hi - lo)) * uniform(seed, stream, key)


def normal(mean: float | Column, sd: float | Column, seed: int, stream: str, key) -> Column:
    """N(mean, sd) by the Box-Muller transform of two keyed uniforms."""
    u1 = uniform(seed, stream + ".r", key)
    u2 = uniform(seed, stream + ".a", key)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    mean_c = mean if isinstance(mean, Column) else F.lit(float(mean))
    sd_c = sd if isinstance(sd, Column) else F.lit(float(sd))
    return mean_c + sd_c * z


def standard_normals(k: int, seed: int, stream: str, key) -> list[Column]:
    """k independent N(0, 1) draws (both Box-Muller outputs are used)."""
    out: list[Column] = []
    for j in range((k + 1) // 2):
        u1 = uniform(seed, f"{stream}.{j}.r", key)
        u2 = uniform(seed, f"{stream}.{j}.a", key)
        r = F.sqrt(F.lit(-2.0) * F.log(u1))
        a = F.lit(2.0 * math.pi) * u2
        out.append(r * F.cos(a))
        out.append(r * F.sin(a))
    return out[:k]


def bernoulli(p: float | Column, seed: int, stream: str, key) -> Column:
    """1 with chance p, else 0, as a bigint."""
    p_c = p if isinstance(p, Column) else F.lit(float(p))
    return F.when(uniform(seed, stream, key) < p_c, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def choice_from_uniform(u: Column, labels: Sequence, weights: Sequence[float] | None = None) -> Column:
    """The label whose cumulative-weight interval holds u; equal weights if none are given."""
    if weights is None:
        weights = [1.0] * len(labels)
    total = float(sum(weights))
    expr = None
    acc = 0.0
    for label, w in zip(labels[:-1], weights[:-1]):
        acc += w / total
        cond = u < F.lit(acc)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    last = F.lit(labels[-1])
    return last if expr is None else expr.otherwise(last)


def choice(labels: Sequence, weights: Sequence[float] | None, seed: int, stream: str, key) -> Column:
    return choice_from_uniform(uniform(seed, stream, key), labels, weights)


def gamma_shape2(scale: float, seed: int, stream: str, key) -> Column:
    """Gamma(shape 2, scale): the sum of two exponentials."""
    u1 = uniform(seed, stream + ".1", key)
    u2 = uniform(seed, stream + ".2", key)
    return F.lit(-float(scale)) * (F.log(u1) + F.log(u2))


def _poisson_cdf(lam: int, tail: float = 1e-12) -> list[float]:
    """Cumulative Poisson probabilities P(X <= k) for k = 0, 1, ... until the tail is negligible."""
    out: list[float] = []
    p = math.exp(-lam)
    acc = 0.0
    k = 0
    while True:
        acc += p
        out.append(acc)
        if 1.0 - acc < tail or k > 10 * max(lam, 1) + 50:
            break
        k += 1
        p = p * lam / k
    return out


def poisson_small(rate: Column, max_rate: int, seed: int, stream: str, key) -> Column:
    """Poisson draw for an integer rate in 0..max_rate, by inverse-CDF table lookup.

    The table of cumulative probabilities is built from the rate, one array
    per rate value; the draw is how many cumulative values lie below u.
    """
    u = uniform(seed, stream, key)
    tables = F.array(*[F.array(*[F.lit(c) for c in _poisson_cdf(r)]) for r in range(max_rate + 1)])
    idx = F.least(F.greatest(rate.cast("int"), F.lit(0)), F.lit(max_rate)) + F.lit(1)
    cdf = F.element_at(tables, idx)
    return F.size(F.filter(cdf, lambda c: c < u)).cast("bigint")


def laplace(scale: float | Column, seed: int, stream: str, key) -> Column:
    """Laplace(0, scale) by inverting its distribution function."""
    u = uniform(seed, stream, key) - F.lit(0.5)
    s = scale if isinstance(scale, Column) else F.lit(float(scale))
    return -s * F.signum(u) * F.log(F.lit(1.0) - F.lit(2.0) * F.abs(u))


def permuted_size(n: int) -> int:
    """How many numbers ``permuted`` chooses from for n rows: a power of four, at least n."""
    return 4 ** max(4, ((max(n, 1) - 1).bit_length() + 1) // 2)


def permuted(index: Column, n: int, seed: int, stream: str) -> Column:
    """A number below ``permuted_size(n)`` for each index in 0 .. n-1, no two alike, in an order that only the seed tells.

    The two halves of the index's bits are mixed in turns, each time by a keyed hash of the other
    half. Every turn can be undone, so different rows keep different numbers without comparing them.
    """
    half = (permuted_size(n).bit_length() - 1) // 2
    mask = F.lit((1 << half) - 1).cast("bigint")
    left, right = F.shiftright(index.cast("bigint"), half), index.cast("bigint").bitwiseAND(mask)
    for turn in range(4):
        mixed = F.xxhash64(F.lit(int(seed)), F.lit(f"{stream}.{turn}"), right).bitwiseAND(mask)
        left, right = right, left.bitwiseXOR(mixed)
    return F.shiftleft(left, half).bitwiseOR(right)
