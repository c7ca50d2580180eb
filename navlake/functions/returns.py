"""Return arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def return_pct(base, latest) -> Column:
    """Simple percentage change, ``(latest - base) / base * 100``; NULL when base is 0."""
    base, latest = _col(base), _col(latest)
    return F.try_divide(latest - base, base) * F.lit(100.0)


def cagr_pct(base, latest, elapsed_days) -> Column:
    """Annualised growth ``((latest / base) ^ (365 / days) - 1) * 100``.

    NULL when base <= 0, latest < 0 or no time has elapsed.
    """
    base, latest, days = _col(base), _col(latest), _col(elapsed_days)
    ok = (base > 0) & (latest >= 0) & (days > 0)
    return F.when(ok, (F.pow(latest / base, F.lit(365.0) / days) - 1) * 100.0)
