"""Outcome flags and category labels of a test.

A test has two stages, *access* and *task*.  For a call a failed access is
a **block** and a failed task a **drop**.  A NULL flag means "no result"
and is never a failure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.rates import _col

# Test types.
CALL = 23
UPLOAD = 19
DOWNLOAD = 20
LDRS = 26
SMS = 14
VIDEO = 27
DATA_TYPES = (UPLOAD, DOWNLOAD, LDRS)

# Half-year periods shown in the two-period review.
REVIEW_PERIODS = ("2025-1H", "2025-2H")

ACCESS = "flag_access_success"
TASK = "flag_task_success"


def is_true(c) -> Column:
    return _col(c).eqNullSafe(F.lit(True))


def is_false(c) -> Column:
    return _col(c).eqNullSafe(F.lit(False))


def failed() -> Column:
    """Access false or task false; NULL flags do not fail."""
    return is_false(ACCESS) | is_false(TASK)


def derived_reportable() -> Column:
    """Valid, has a period name and not blocklisted (NULL blocklist allowed)."""
    return is_true("flag_valid") & F.col("period_name").isNotNull() & ~is_true("blocklisted")


def reportable() -> Column:
    """The stored flag when present, otherwise the derived rule."""
    return F.coalesce(F.col("is_reportable"), derived_reportable())


def nr_class(best_network_type) -> Column:
    """5G class of a data test: stand-alone, mixed, or none.

    Only the exact labels count: ``NR SA`` is stand-alone and the single
    string ``NR NSA, LTE`` is mixed; everything else, plain ``NR NSA``,
    other spellings and NULL included, is ``Non-NR``.
    """
    b = _col(best_network_type)
    return (
        F.when(b == "NR SA", F.lit("NR-5G"))
        .when(b == "NR NSA, LTE", F.lit("Mixed-NR_5G"))
        .otherwise(F.lit("Non-NR"))
    )


def nr_class_order(label) -> Column:
    c = _col(label)
    return F.when(c == "NR-5G", 1).when(c == "Mixed-NR_5G", 2).when(c == "Non-NR", 3)


def period_label(collection_set, periods: Sequence[str] = REVIEW_PERIODS) -> Column:
    """The half-year a set name ends with, else ``Other`` (NULL names too)."""
    name = _col(collection_set)
    expr = F.lit("Other")
    for p in reversed(list(periods)):
        expr = F.when(name.endswith(p), F.lit(p)).otherwise(expr)
    return expr
