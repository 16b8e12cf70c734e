"""The stored table with a primary key, and the weekly loads merged into it."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipstat.operators.upsert import latest_per_key, merge_loads
from clipstat.sources.keyed import ORDER, KeyedTable, order_by
from clipstat.sources.tables import read_videos
from tests.compare import assert_same_rows
from tests.conftest import data_dir

SCHEMA = T.StructType().add("id", "long").add("n", "integer").add("t", "string")


def _table(spark, folder):
    return KeyedTable(spark, folder, SCHEMA, "id", "n int, digest string", buckets=4)


def _merge(spark, table, name, rows):
    load = spark.createDataFrame([(name,)], "load string")
    if not table.lacking(load).isEmpty():
        table.merge(spark.createDataFrame(rows, SCHEMA).withColumn(ORDER, order_by(["n"], SCHEMA)), load)


def _files(folder):
    return {
        os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns
        for at, _, names in os.walk(f"{folder}/rows") for name in names if name.endswith(".parquet")
    }


def _held(table):
    return sorted(map(tuple, table.rows().collect()))


def test_only_buckets_with_new_rows_are_rewritten(spark, scratch):
    table = _table(spark, scratch)
    assert _held(table) == []
    _merge(spark, table, "first", [(i, 1, "a") for i in range(40)] + [(None, 9, "no key"), (3, None, "older")])
    before = _files(scratch)
    assert _held(table) == [(i, 1, "a") for i in range(40)]
    _merge(spark, table, "second", [(7, 2, None), (8, 0, "late"), (9, 1, "a")])
    added = {path.split("/rows/")[1].rsplit("/", 1)[0] for path in set(_files(scratch)) - set(before)}
    bucket = spark.range(7, 8).select(F.pmod(F.xxhash64("id"), F.lit(4))).first()[0]
    assert added == {f"place=0/bucket={bucket}"}
    assert before.items() <= _files(scratch).items()
    assert _held(table) == [(i, 2 if i == 7 else 1, None if i == 7 else "a") for i in range(40)]


def test_old_and_repeated_loads_change_nothing(spark, scratch):
    table = _table(spark, scratch)
    new = [(i, 5, "new") for i in range(20)]
    _merge(spark, table, "new", new)
    before = _files(scratch)
    _merge(spark, table, "new", [(1, 99, "same name")])
    _merge(spark, table, "again", new)
    _merge(spark, table, "old", [(i, 4, "old") for i in range(20)])
    _merge(spark, table, "empty", [])
    assert _files(scratch) == before and _held(table) == new
    assert {r.load for r in table.committed().collect()} == {"new", "again", "old", "empty"}


def test_a_stopped_merge_leaves_the_table_as_it_was(spark, scratch, monkeypatch):
    table = _table(spark, scratch)
    _merge(spark, table, "first", [(i, 1, "a") for i in range(20)])
    with monkeypatch.context() as stop, pytest.raises(RuntimeError):
        stop.setattr(F, "collect_set", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped before the ledger")))
        _merge(spark, table, "second", [(i, 2, "b") for i in range(20)])
    assert _held(table) == [(i, 1, "a") for i in range(20)]
    _merge(spark, table, "second", [(i, 2, "b") for i in range(10)])
    assert _held(table) == [(i, 2, "b") if i < 10 else (i, 1, "a") for i in range(20)]


def test_weekly_loads_in_any_order_equal_one_choice_over_all(spark, scratch):
    videos = read_videos(spark, data_dir("odd"))
    days = [r[0] for r in videos.select(F.to_date("insert_time")).distinct().orderBy(F.desc_nulls_last("to_date(insert_time)")).collect()]
    late = videos.where(F.to_date("insert_time").eqNullSafe(F.lit(days[0])))
    merge_loads(spark, late, scratch)  # the newest load first
    before = _files(scratch)
    merge_loads(spark, late, scratch)
    assert _files(scratch) == before
    assert_same_rows(merge_loads(spark, videos, scratch).toPandas(), latest_per_key(videos).toPandas())


def test_newest_row_with_worked_out_ties(spark):
    day = dt.datetime(2025, 1, 3)
    rows = [(1, None, 99), (1, day, None), (1, day, 5), (1, day, 4), (2, None, None)]
    made = spark.createDataFrame(rows, "aid long, insert_time timestamp, view_count long")
    assert sorted(map(tuple, latest_per_key(made).collect())) == [(1, day, 5), (2, None, None)]
