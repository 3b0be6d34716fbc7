"""Text clean-up shared by the reports that merge spelling variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.rates import _col


def strip(c) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def fold(c) -> Column:
    """Stripped and lower-cased, so case and surrounding spaces do not matter."""
    return F.lower(strip(c))
