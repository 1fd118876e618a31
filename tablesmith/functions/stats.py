"""Closed-form statistics as Spark expressions (Spark SQL has no erf or probit)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Abramowitz and Stegun 26.2.17: coefficients of the normal tail polynomial.
_AS_P = 0.2316419
_AS_B = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)

# Acklam's rational approximation of the normal quantile function:
# numerator and denominator coefficients for the central and tail regions.
_PPF_A = (-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02,
          1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00)
_PPF_B = (-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02,
          6.680131188771972e01, -1.328068155288572e01)
_PPF_C = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00,
          -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00)
_PPF_D = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00,
          3.754408661907416e00)
_PPF_LOW = 0.02425


def _poly(x: Column, coeffs) -> Column:
    out = F.lit(coeffs[0])
    for c in coeffs[1:]:
        out = out * x + F.lit(c)
    return out


def normal_cdf(x: Column) -> Column:
    """Standard normal distribution function, absolute error below 1e-7."""
    ax = F.abs(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(_AS_P) * ax)
    poly = t * _poly(t, tuple(reversed(_AS_B)))
    pdf = F.exp(-ax * ax / F.lit(2.0)) / F.lit(math.sqrt(2.0 * math.pi))
    upper = F.lit(1.0) - pdf * poly
    return F.when(x >= 0, upper).otherwise(F.lit(1.0) - upper)


def normal_ppf(p: Column) -> Column:
    """Standard normal quantile function for p strictly inside (0, 1)."""
    q_low = F.sqrt(F.lit(-2.0) * F.log(p))
    low = _poly(q_low, _PPF_C) / (_poly(q_low, _PPF_D) * q_low + F.lit(1.0))
    q_high = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - p))
    high = -_poly(q_high, _PPF_C) / (_poly(q_high, _PPF_D) * q_high + F.lit(1.0))
    q = p - F.lit(0.5)
    r = q * q
    mid = _poly(r, _PPF_A) * q / (_poly(r, _PPF_B) * r + F.lit(1.0))
    return F.when(p < _PPF_LOW, low).when(p > 1.0 - _PPF_LOW, high).otherwise(mid)


def ks_p_value(d: Column, n: Column, m: Column, terms: int = 100) -> Column:
    """Asymptotic two-sample Kolmogorov-Smirnov p-value.

    p = 2 * sum_{j>=1} (-1)^(j-1) exp(-2 j^2 lambda^2), with
    lambda = D (sqrt(e) + 0.12 + 0.11 / sqrt(e)) and e = n m / (n + m);
    p = 1 when lambda < 0.2.
    """
    e = n.cast("double") * m.cast("double") / (n + m).cast("double")
    se = F.sqrt(e)
    lam = d * (se + F.lit(0.12) + F.lit(0.11) / se)
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)),
        F.lit(0.0),
        lambda acc, j: acc
        + F.when(j % 2 == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
        * F.exp(F.lit(-2.0) * (j * j).cast("double") * lam * lam),
    )
    return F.when(lam < 0.2, F.lit(1.0)).otherwise(F.lit(2.0) * series)


# Letter grades by lower bound of the score.
GRADE_CUTOFFS = (
    (90.0, "A+"),
    (85.0, "A"),
    (80.0, "A-"),
    (75.0, "B+"),
    (70.0, "B"),
    (65.0, "B-"),
    (60.0, "C+"),
    (55.0, "C"),
    (50.0, "C-"),
)


def grade(score: Column) -> Column:
    """Letter grade of an unrounded 0-100 score; F below 50 or when missing."""
    expr = None
    for bound, letter in GRADE_CUTOFFS:
        cond = score >= F.lit(bound)
        expr = F.when(cond, F.lit(letter)) if expr is None else expr.when(cond, F.lit(letter))
    return expr.otherwise(F.lit("F"))


def overall_score(statistical: Column, utility: Column, privacy: Column) -> Column:
    """Weighted overall score 0.4 / 0.4 / 0.2; a missing component counts as 0."""
    z = F.lit(0.0)
    return (
        F.lit(0.4) * F.coalesce(statistical, z)
        + F.lit(0.4) * F.coalesce(utility, z)
        + F.lit(0.2) * F.coalesce(privacy, z)
    )
