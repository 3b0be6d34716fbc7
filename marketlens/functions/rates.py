"""Rates, rounding and percentiles shared by the reports.

All percentages are computed in decimal arithmetic and rounded half away
from zero, so 23 of 160 gives 14.38 (a double would give 14.37).  Spark's
``round`` on decimals rounds half up in magnitude, which is half away from
zero for negative values too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RATE = "decimal(18,2)"
DELTA_1 = "decimal(18,1)"
_COUNT = "decimal(20,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct(n, d) -> Column:
    """``100 * n / d`` rounded half away from zero to 2 places.

    ``n`` and ``d`` are counts.  NULL when ``d`` is 0 or NULL.
    """
    q = F.try_divide(_col(n).cast(_COUNT) * F.lit(100), _col(d).cast(_COUNT))
    return F.round(q, 2).cast(RATE)


def pct_of_rates(n, d) -> Column:
    """``100 * n / d`` for two-place decimal values (e.g. a delta over a rate)."""
    q = F.try_divide(_col(n).cast(RATE) * F.lit(100), _col(d).cast(RATE))
    return F.round(q, 2).cast(RATE)


def pct_or_zero(n, d) -> Column:
    """Like :func:`pct`, but 0.00 whenever the numerator is 0."""
    return F.when(_col(n) == 0, F.lit(0).cast(RATE)).otherwise(pct(n, d))


def round2(x) -> Column:
    """Round a double half away from zero to 2 places, staying a double.

    The value is first taken to 10 decimal places, so an interpolated
    percentile such as 180.675 (held as 180.67499999999998) rounds to
    180.68 as its decimal value says, not down as its binary value would.
    """
    return F.round(_col(x).cast("decimal(38,10)"), 2).cast("double")


def rate_from_double(x) -> Column:
    """A double measure rounded to 2 places as a two-place decimal."""
    return F.round(_col(x).cast("decimal(38,10)"), 2).cast(RATE)


def delta1(a, b) -> Column:
    """``a - b`` of two-place rates, rounded half away from zero to 1 place."""
    return F.round(_col(a) - _col(b), 1).cast(DELTA_1)


def percentile(x, p: float) -> Column:
    """Exact percentile with linear interpolation at position p*(n-1).

    NULL inputs are ignored; NULL when the group has no value.  Spark keeps
    a value->count map per group and merges maps across tasks, so the work is
    combined map-side before the shuffle.
    """
    return F.percentile(_col(x), F.lit(p))


def percentile_rounded(x, p: float) -> Column:
    return round2(percentile(x, p))


def approx_percentile(x, p: float, accuracy: int = 10000) -> Column:
    """An input value whose rank is within n/accuracy of the exact rank.

    Greenwald-Khanna sketches are merged across tasks, so memory per group
    is bounded however large the group is.  With the default accuracy the
    rank error is at most 0.01% of n, well inside a 1% bound.
    """
    return F.percentile_approx(_col(x), F.lit(p), F.lit(accuracy))


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))
