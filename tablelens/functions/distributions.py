"""Tail probabilities of Student's t, F and chi-square without SciPy.

Hypothesis tests aggregate in Spark down to one row per feature; only those
rows reach these pandas UDFs.  Each tail is a ratio of two integrals of the same
density, found by Gauss-Legendre quadrature on a scale where the density is
smooth.  No gamma function is needed, so nothing cancels for large samples.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.worker import ship_by_value

ship_by_value(__name__)

_NODES, _WEIGHTS = (x.tolist() for x in np.polynomial.legendre.leggauss(24))


def _integral(log_density: Callable[[float], float], start: float, step: float, end: float, top: float) -> float:
    """Integral of ``exp(log_density - top)`` from ``start`` towards ``end``, by panels until they add nothing.

    ``step`` is signed; panels widen as the density falls off.
    """
    total, at = 0.0, start
    while at != end:
        stop = at + step
        stop = min(stop, end) if step > 0 else max(stop, end)
        half, middle = (stop - at) / 2, (stop + at) / 2
        part = abs(half) * sum(w * math.exp(log_density(middle + half * x) - top) for x, w in zip(_NODES, _WEIGHTS))
        total += part
        if part <= total * 1e-17:
            break
        at, step = stop, step * 1.25
    return total


def _upper_share(log_density: Callable[[float], float], cut: float, end: float, peak: float, width: float) -> float:
    """Share of a one-peaked density on (0, end) that lies above ``cut``; its constant factor cancels out."""
    top = log_density(peak)
    below = _integral(log_density, peak, -width, 0.0, top) if peak > 0 else 0.0
    whole = below + _integral(log_density, peak, width, end, top)
    if cut < peak:
        return 1.0 - _integral(log_density, cut, -width, 0.0, top) / whole
    # Far out, the density falls within a small part of its width.
    here = log_density(cut)
    slope = (here - log_density(cut + width * 1e-3)) / (width * 1e-3)
    return math.exp(here - top) * _integral(log_density, cut, min(width, 2 / max(slope, 1e-300)), end, here) / whole


def t_two_sided(t: float, dof: float) -> float:
    """Chance of a Student's t at least this far from 0; its square has an F distribution."""
    if t is None or dof is None or math.isnan(t) or math.isnan(dof) or dof <= 0:
        return float("nan")
    return f_upper(t * t, 1.0, dof)


def f_upper(f: float, d1: float, d2: float) -> float:
    """Chance of a larger F.  The angle with tangent sqrt(d1 f / d2) has density sin^(d1 - 1) cos^(d2 - 1)."""
    if f is None or d1 is None or d2 is None or math.isnan(f) or d1 <= 0 or d2 <= 0:
        return float("nan")
    if math.isinf(f):
        return 0.0
    if f <= 0:
        return 1.0

    def log_density(angle: float) -> float:
        sine = math.sin(angle)
        rise = (d1 - 1) * math.log(sine) if d1 != 1 else 0.0
        return rise + (d2 - 1) * (0.5 * math.log1p(-sine * sine) if sine < 0.7 else math.log(max(math.cos(angle), 1e-300)))

    peak = math.atan(math.sqrt(max(d1 - 1, 0.0) / (d2 - 1))) if d2 > 1 else (math.pi / 4 if d1 > 1 else 0.0)
    return _upper_share(log_density, math.atan(math.sqrt(d1 * f / d2)), math.pi / 2, peak, 1 / math.sqrt(2 * (d1 + d2)))


def chi2_upper(x: float, dof: float) -> float:
    """Chance of a larger chi-square.  Its root has density r^(dof - 1) exp(-r^2 / 2)."""
    if x is None or dof is None or math.isnan(x) or dof <= 0:
        return float("nan")
    if math.isinf(x):
        return 0.0
    if x <= 0:
        return 1.0
    peak = math.sqrt(max(dof - 1, 0.0))

    def log_density(root: float) -> float:
        # Taken relative to the peak, so that nothing cancels for large dof.
        if not peak:
            return (dof - 1) * math.log(root) - root * root / 2 if dof != 1 else -root * root / 2
        change = (root - peak) / peak
        return peak * peak * (math.log1p(change) - change - change * change / 2) if change > -1 else -math.inf

    return _upper_share(log_density, math.sqrt(x), math.inf, peak, 0.5)


def _nullable(v: float) -> float | None:
    return None if v is None or math.isnan(v) else v


@F.pandas_udf(T.DoubleType())
def t_pvalue(t: pd.Series, dof: pd.Series) -> pd.Series:
    """Two-sided p-value of Student's t."""
    return pd.Series([_nullable(t_two_sided(a, b)) if pd.notna(a) and pd.notna(b) else None
                      for a, b in zip(t, dof)], dtype="float64")


@F.pandas_udf(T.DoubleType())
def f_pvalue(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    """Upper-tail p-value of the F distribution."""
    return pd.Series([_nullable(f_upper(a, b, c)) if pd.notna(a) and pd.notna(b) and pd.notna(c) else None
                      for a, b, c in zip(f, d1, d2)], dtype="float64")


@F.pandas_udf(T.DoubleType())
def chi2_pvalue(x: pd.Series, dof: pd.Series) -> pd.Series:
    """Upper-tail p-value of chi-square."""
    return pd.Series([_nullable(chi2_upper(a, b)) if pd.notna(a) and pd.notna(b) else None
                      for a, b in zip(x, dof)], dtype="float64")
