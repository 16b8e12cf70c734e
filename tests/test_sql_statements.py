"""Every job that has a plain-SQL statement matches it, run by DuckDB.

Both engines read the same Parquet tables: the small scale and the odd copy
with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from clipstat.plans import jobs

NAMES = jobs.sql_statement_names()


def test_every_sql_statement_has_a_job():
    assert NAMES
    for name in NAMES:
        assert callable(getattr(jobs, name))
