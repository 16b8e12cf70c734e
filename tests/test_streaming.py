"""Continuous jobs end with the batch results, across restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clipstat.operators import summary
from clipstat.operators.trend import daily_series, forecast
from clipstat.operators.upsert import latest_per_key
from clipstat.sources import sqldump
from clipstat.sources.tables import read_dump_lines, read_videos
from clipstat.streaming import jobs as streams
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def _shards(df, folder, parts, seed=3):
    """Write ``df`` as ``parts`` files in a shuffled order, one folder each."""
    shuffled = df.orderBy((df.columns[0]))
    pieces = shuffled.randomSplit([1.0] * parts, seed)
    paths = []
    for i, piece in enumerate(pieces):
        path = os.path.join(folder, f"part{i}")
        piece.write.parquet(path)
        paths.append(path)
    return paths


def _feed(spark, paths, source):
    """Move shard files into the watched folder (made-up arrival order)."""
    os.makedirs(source, exist_ok=True)
    for path in paths:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(source, f"{os.path.basename(path)}-{name}"))


@pytest.mark.parametrize(
    "job, batch, keys",
    [
        (streams.daily_stats_stream, lambda v: summary.daily_stats(v), ["pubdate_day"]),
        (streams.category_counts_stream, lambda v: summary.category_counts(v).drop("rank"), ["tname"]),
        (streams.creator_totals_stream, lambda v: summary.creator_totals(v), ["owner_name"]),
        (streams.latest_videos_stream, lambda v: latest_per_key(v), ["aid"]),
        (streams.view_forecast_stream, lambda v: forecast(daily_series(v)), ["forecast_date"]),
    ],
)
def test_stream_restarts_to_batch_result(spark, scratch, job, batch, keys):
    videos = read_videos(spark, data_dir("odd"))
    paths = _shards(videos, os.path.join(scratch, "shards"), 4)
    source = os.path.join(scratch, "source")
    out = os.path.join(scratch, "out")
    _feed(spark, paths[:2], source)
    job(spark, source, out, max_files=1)
    _feed(spark, paths[2:], source)
    final = job(spark, source, out, max_files=1)
    assert_same_rows(final.toPandas(), batch(videos).select(*final.columns).toPandas())


def test_dump_stream_matches_batch(spark, scratch):
    lines = read_dump_lines(spark, data_dir("odd"))
    paths = _shards(lines, os.path.join(scratch, "shards"), 3)
    source = os.path.join(scratch, "source")
    out = os.path.join(scratch, "out")
    _feed(spark, paths[:1], source)
    streams.dump_ingest_stream(spark, source, out, max_files=1)
    _feed(spark, paths[1:], source)
    rows, rejects = streams.dump_ingest_stream(spark, source, out, max_files=1)
    batch_rows, _ = sqldump.read_sql_dump(lines)
    assert_same_rows(rows.toPandas(), batch_rows.toPandas())
    assert_same_rows(rejects.toPandas(), sqldump.dump_rejects(lines).toPandas())


def test_batch_replayed_after_a_crash_is_not_counted_twice(spark, scratch):
    videos = read_videos(spark, data_dir("odd"))
    paths = _shards(videos, os.path.join(scratch, "shards"), 3)
    source = os.path.join(scratch, "source")
    out = os.path.join(scratch, "out")
    _feed(spark, paths, source)
    streams.category_counts_stream(spark, source, out, max_files=1)
    # Simulate a stop after the last batch's output was written but before
    # the stream recorded it as done: that batch runs again on restart.
    commits = os.path.join(out, "checkpoint", "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    final = streams.category_counts_stream(spark, source, out, max_files=1)
    expected = summary.category_counts(videos).drop("rank")
    assert_same_rows(final.toPandas(), expected.select(*final.columns).toPandas())


def test_keyed_log_snapshots_do_not_change_the_table(spark, scratch):
    from clipstat.streaming.core import KeyedLog, latest_by_key

    videos = read_videos(spark, data_dir("odd"))
    pieces = videos.randomSplit([1.0] * 5, 11)
    schema = summary.creator_totals(videos).schema
    def reduce(rows):
        return latest_by_key(rows, ["owner_name"])

    compacted = KeyedLog(spark, os.path.join(scratch, "a"), schema, reduce, compact_every=2)
    plain = KeyedLog(spark, os.path.join(scratch, "b"), schema, reduce, compact_every=0)
    seen = None
    for batch_id, piece in enumerate(pieces):
        seen = piece if seen is None else seen.unionByName(piece)
        totals = summary.creator_totals(seen)
        compacted.append(totals, batch_id)
        plain.append(totals, batch_id)
    assert os.path.isdir(os.path.join(scratch, "a", "snapshots", "slot=0"))
    expected = summary.creator_totals(videos).toPandas()
    assert_same_rows(compacted.current().toPandas(), expected)
    assert_same_rows(plain.current().toPandas(), expected)
    assert_same_rows(
        compacted.current(upto=3).toPandas(), plain.current(upto=3).toPandas()
    )
