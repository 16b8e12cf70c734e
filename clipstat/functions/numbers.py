"""Numeric projections and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix for counts written in units of ten thousand (U+4E07).
WAN = "万"


def duration_minutes(duration_seconds: Column) -> Column:
    """Length in fractional minutes as a double; null stays null."""
    return duration_seconds.cast("double") / F.lit(60.0)


def one_decimal(value: Column) -> Column:
    """A double written with exactly one decimal and no grouping.

    ``format_number`` rounds half-to-even on the double's exact binary value,
    which is how Python's ``'%.1f'`` formatting rounds; the thousands
    separators it adds are removed.  Negative values keep their minus sign,
    including ``-0.0``.
    """
    return F.regexp_replace(F.format_number(value.cast("double"), 1), ",", "")


def wan_label(count: Column) -> Column:
    """A count in units of 10,000 with one decimal and the suffix 万."""
    return F.concat(one_decimal(count.cast("double") / F.lit(10000.0)), F.lit(WAN))
