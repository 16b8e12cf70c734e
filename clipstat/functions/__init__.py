"""Column-level functions: time conversion, number formatting, name folding."""

from clipstat.functions.numbers import duration_minutes, one_decimal, wan_label
from clipstat.functions.text import fold_name
from clipstat.functions.time import publish_day, publish_time

__all__ = [
    "duration_minutes",
    "fold_name",
    "one_decimal",
    "publish_day",
    "publish_time",
    "wan_label",
]
