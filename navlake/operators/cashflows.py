"""Internal rate of return of dated cash flows (XIRR), vectorised over Arrow batches."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from navlake.session import ship_package


def _xirr(days: np.ndarray, amounts: np.ndarray, final_day: float, final_value: float) -> float | None:
    """Annual rate r > -1 with sum(amount (1+r)^(-d/365)) + final (1+r)^(-dT/365) = 0.

    With x = ln(1 + r) and both sides scaled by (1+r)^(dT/365), the
    equation becomes g(x) = final + sum(amount * exp(x (dT - d) / 365)) = 0,
    where every investment (negative amount) sits on or before dT, so g falls
    with x. It has a root when something was invested before dT and the final
    value exceeds what was invested on dT itself; the bracket then grows until it
    holds the root. A rate too large for a double is null.
    """
    lag = (final_day - days) / 365.0

    def g(x):
        return final_value + float(np.sum(amounts * np.exp(np.minimum(x * lag, 700.0))))

    if not (amounts[lag > 0] < 0).any() or final_value + float(amounts[lag <= 0].sum()) <= 0:
        return None
    lo, hi = -1.0, 1.0
    while g(lo) <= 0:
        lo *= 2
    while g(hi) > 0:
        hi *= 2
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if g(mid) > 0:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13:
            break
    return float(np.expm1(mid)) if (mid := 0.5 * (lo + hi)) < 709 else None


def _xirr_batch(days: pd.Series, amounts: pd.Series, final_day: pd.Series, final_value: pd.Series) -> pd.Series:
    out = []
    for d, a, fd, fv in zip(days, amounts, final_day, final_value):
        if d is None or a is None or fd is None or fv is None or len(d) == 0:
            out.append(None)
            continue
        out.append(_xirr(np.asarray(d, dtype=float), np.asarray(a, dtype=float), float(fd), float(fv)))
    return pd.Series(out, dtype="float64")


_UDF = {}


def xirr_rate(days, amounts, final_day, final_value):
    """XIRR per row as a column: ``days`` and ``amounts`` are arrays of flows, plus one final value.

    The pandas UDF is created on first use, so importing this module needs
    no active session.
    """
    ship_package(SparkSession.active())
    if "xirr" not in _UDF:
        _UDF["xirr"] = F.pandas_udf(_xirr_batch, T.DoubleType())
    return _UDF["xirr"](days, amounts, final_day, final_value)
