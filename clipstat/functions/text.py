"""Name folding for case- and accent-insensitive comparison."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_text(text: str | None) -> str | None:
    """Full Unicode case folding, canonical decomposition, marks dropped.

    White space, width and punctuation are left as they are, so only case
    and accents stop counting.
    """
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text.casefold())
    return "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))


@F.pandas_udf(T.StringType())
def _fold_series(names: pd.Series) -> pd.Series:
    return names.map(fold_text, na_action="ignore")


def fold_name(name: Column) -> Column:
    """Folded form of a name (see ``fold_text``).

    Spark has no Unicode normalisation function, so this is an Arrow-batched
    pandas UDF.  Callers apply it to distinct names only, after a JVM-side
    aggregation has reduced the rows, so its cost does not grow with the
    table.
    """
    return _fold_series(name)
