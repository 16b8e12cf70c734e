"""Dump text to typed rows: a worked example, the tables' dumps checked
against an independent parser, and a render-then-parse round trip."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipstat.schema import CATEGORY_COLUMNS, VIDEO_COLUMNS
from clipstat.sources import sqldump
from clipstat.sources.tables import read_dump_lines
from tests import dump_by_hand
from tests.conftest import data_dir

LINE_SCHEMA = "line_id long, file_name string, line_no int, line string"
SMALL = [
    ("id", T.LongType(), ""),
    ("a", T.StringType(), ""),
    ("b", T.StringType(), ""),
    ("c", T.StringType(), ""),
]


def lines_frame(spark, texts, file_name="f.sql"):
    return spark.createDataFrame(
        [(i, file_name, i + 1, t) for i, t in enumerate(texts)], LINE_SCHEMA
    )


def test_worked_example(spark):
    # Made-up dump lines: quotes, escapes and separators inside strings.
    lines = lines_frame(
        spark,
        [
            "-- comment line",
            "INSERT INTO `t` VALUES (1,'a;b),(c','it\\'s\\nok',NULL),(2,'NULL','back\\\\n','');",
            "INSERT INTO `t` VALUES (3,'too few'),('x','bad','id','type');",
            "INSERT INTO `other` VALUES (9,'not','this','table');",
        ],
    )
    parsed = sqldump.parse_table(lines, "t", SMALL)
    got = sorted(tuple(r) for r in sqldump.accepted_rows(parsed, SMALL).collect())
    assert got == [(1, "a;b),(c", "it's\nok", None), (2, "NULL", "back\\n", "")]
    rejects = sorted((r["line_no"], r["tuple_no"], r["reason"]) for r in sqldump.rejects_of(parsed).collect())
    assert rejects == [(3, 1, "field_count"), (3, 2, "bad_value")]


def test_escapes_column_lists_and_cut_lines(spark):
    # Made-up lines: a column list without c, doubled quotes, every escape,
    # a carriage return, a cut-off line and trailing junk.
    lines = lines_frame(
        spark,
        [
            "INSERT INTO `t` (`id`,`b`,`a`) VALUES (5,'x''y','\\0\\b\\t\\Z\\q\\\"'),('6','p','q');\r",
            "INSERT INTO `t` VALUES (7,'a','b','c'),(8,'unterminated (9,'x','y','z')",
            "INSERT INTO `t` VALUES (10,'a','b','c') junk",
            "INSERT INTO `t` VALUES (99999999999999999999,'a','b','c'),(-3,'a','b','c');",
            "INSERT INTO `t` VALUES (1.5,'a','b','c'),('',NULL,NULL,NULL),(+4,'a','b','c');",
        ],
    )
    parsed = sqldump.parse_table(lines, "t", SMALL)
    got = sorted(tuple(r) for r in sqldump.accepted_rows(parsed, SMALL).collect())
    assert got == [
        (-3, "a", "b", "c"),
        (5, "\x00\b\t\x1aq\"", "x'y", None),
        (6, "q", "p", None),
        (7, "a", "b", "c"),
        (10, "a", "b", "c"),
    ]
    rejects = sorted((r["line_no"], r["tuple_no"], r["reason"]) for r in sqldump.rejects_of(parsed).collect())
    assert rejects == [
        (2, 2, "truncated"),
        (3, 2, "truncated"),
        (4, 1, "bad_value"),
        (5, 1, "bad_value"),
        (5, 2, "bad_value"),
        (5, 3, "bad_value"),
    ]


def test_timestamps_are_utc_whatever_the_session_zone(spark):
    lines = lines_frame(
        spark,
        [
            "INSERT INTO `t` VALUES (1,'2024-03-10 02:30:00'),(2,'0000-00-00 00:00:00'),(3,'2024-02-30 00:00:00'),(4,NULL);"
        ],
    )
    cols = [("id", T.LongType(), ""), ("ts", T.TimestampType(), "")]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        parsed = sqldump.parse_table(lines, "t", cols)
        got = {r["id"]: r["epoch"] for r in sqldump.accepted_rows(parsed, cols).select("id", F.unix_seconds("ts").alias("epoch")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {1: 1710037800, 4: None}


def _by_hand(folder, spark):
    lines = [(r["file_name"], r["line_no"], r["line"]) for r in read_dump_lines(spark, folder).collect()]
    kinds = {T.LongType(): "bigint", T.IntegerType(): "int", T.TimestampType(): "timestamp", T.StringType(): "text"}
    video = [(n, kinds[t]) for n, t, _ in VIDEO_COLUMNS]
    cats = [(n, kinds[t]) for n, t, _ in CATEGORY_COLUMNS]
    return dump_by_hand.parse_lines(lines, "weekly_videos", video), dump_by_hand.parse_lines(lines, "video_categories", cats)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_matches_independent_parser(spark, folder):
    path = data_dir(folder)
    (rows, rejects), (cat_rows, cat_rejects) = _by_hand(path, spark)
    lines = read_dump_lines(spark, path)
    parsed = sqldump.parse_table(lines, "weekly_videos")
    ours = parsed.where("reason IS NULL").select(
        "file_name", "line_no", "tuple_no", *[F.col(n) for n, _, _ in VIDEO_COLUMNS]
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    got = sorted(
        (r[0], r[1], r[2], tuple(r[3:-1]) + (r[-1].replace(tzinfo=None) if r[-1] else None,))
        for r in ours.collect()
    )
    assert before == "UTC"
    assert got == sorted(rows)
    ours_rejects = sorted(tuple(r)[:5] for r in sqldump.dump_rejects(lines).select("table_name", "file_name", "line_no", "tuple_no", "reason").collect())
    assert ours_rejects == sorted(rejects + cat_rejects)
    assert sorted(tuple(r) for r in sqldump.category_rows(lines).collect()) == sorted(set(v for *_, v in cat_rows))


def _render(value):
    if value is None:
        return "NULL"
    if isinstance(value, int):
        return str(value)
    out = value.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n").replace("\r", "\\r").replace("\x00", "\\0").replace("\x1a", "\\Z")
    return f"'{out}'"


def test_render_then_parse_round_trip(spark):
    rng = random.Random(7)
    alphabet = ["a", "Z", " ", "'", "\\", "\n", "\r", "\t", ";", ",", "(", ")", "),(", "NULL", "万", "🎬", "\x00", "\x1a", '"']
    rows = []
    for i in range(300):
        def text():
            if rng.random() < 0.1:
                return None
            return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30)))
        rows.append((rng.randint(-(2**62), 2**62) if i % 10 else None, text(), text(), text()))
    texts = []
    for start in range(0, len(rows), 25):
        chunk = rows[start : start + 25]
        tuples = ",".join("(" + ",".join(_render(v) for v in r) + ")" for r in chunk)
        texts.append(f"INSERT INTO `t` VALUES {tuples};")
    parsed = sqldump.parse_table(lines_frame(spark, texts), "t", SMALL)
    got = sorted((tuple(r) for r in sqldump.accepted_rows(parsed, SMALL).collect()), key=repr)
    assert got == sorted(rows, key=repr)
    assert parsed.where("reason IS NOT NULL").count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_load_audit_matches_independent_parser(spark, folder):
    path = data_dir(folder)
    (rows, rejects), (cat_rows, cat_rejects) = _by_hand(path, spark)
    lines = read_dump_lines(spark, path)
    audit = {r["file_name"]: tuple(r)[1:] for r in sqldump.load_audit(lines).collect()}
    expected = {}
    for f, n in lines.groupBy("file_name").count().collect():
        all_rejects = [r for r in rejects + cat_rejects if r[1] == f]
        expected[f] = (
            n,
            sum(1 for r in rows if r[0] == f),
            sum(1 for r in cat_rows if r[0] == f),
            len(all_rejects),
            any(r[4] == "truncated" for r in all_rejects),
        )
    assert audit == expected


def test_default_fill_only_fills_omitted_load_times(spark):
    from clipstat.sources.loader import utc_timestamp

    # Made-up lines: one INSERT without insert_time in its column list, one
    # with an explicit NULL and one with a value.
    cols = "(`aid`,`title`)"
    full_null = ",".join(["1"] + ["NULL"] * 23)
    full_value = ",".join(["2"] + ["NULL"] * 22 + ["'2024-01-05 10:00:00'"])
    lines = lines_frame(
        spark,
        [
            f"INSERT INTO `weekly_videos` {cols} VALUES (3,'a');",
            f"INSERT INTO `weekly_videos` VALUES ({full_null}),({full_value});",
        ],
    )
    moment = dt.datetime(2025, 3, 7, tzinfo=dt.timezone.utc)
    got = {
        r["aid"]: r["t"]
        for r in sqldump.filled_video_tuples(lines, utc_timestamp(moment))
        .select("aid", F.unix_seconds("insert_time").alias("t"))
        .collect()
    }
    assert got == {3: int(moment.timestamp()), 1: None, 2: 1704448800}


def test_lines_cut_before_values_white_space_and_trailing_newlines(spark):
    # Made-up damaged and hand-edited dump lines.
    lines = lines_frame(spark, [
        "INSERT INTO `t` (id, a",
        "INSERT INTO `t` VALUES (1,'a','b','c') , ( 2,'d','e','f'),",
        "INSERT INTO `t` VALUES ('12\\n','a','b','c');",
        "INSERT INTO `t` VALUES (3,'g','h','i'), (4,'j','k','l') ;",
    ])
    parsed = sqldump.parse_table(lines, "t", SMALL)
    found = {(r.line_no, r.tuple_no): (r.reason, r.id) for r in parsed.collect()}
    assert found[1, 1][0] == "truncated"
    assert found[2, 1] == (None, 1) and found[2, 2] == (None, 2) and found[2, 3][0] == "truncated"
    assert found[3, 1][0] == "bad_value"
    assert found[4, 1] == (None, 3) and found[4, 2] == (None, 4) and len(found) == 7
