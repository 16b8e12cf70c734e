"""Typed rows from the text of SQL dump files, read as a table of lines.

A dump holds one multi-row ``INSERT INTO `table` [(`col`, ...)] VALUES
(...),(...);`` statement per line (newlines inside strings are escaped), so
every line can be parsed on its own: the work is a per-row projection done
where the lines are read, with nothing on the driver (lines are only dealt
out to idle cores when the input has fewer splits than cores).  Dump text is
never executed.

Parsing uses Java regular expressions with possessive quantifiers, so long
string values are matched run by run without backtracking:

* a quoted literal is ``'`` then runs of ordinary characters, backslash
  pairs or doubled quotes, then ``'``;
* tuples are read with ``\\G`` so each must start where the previous one
  ended: once a tuple does not close (a file cut off mid-line), nothing
  after it is taken for a tuple, even parentheses inside the cut string;
* fields are split the same way, and a tuple whose fields do not cover its
  whole text is malformed.

Literals: unquoted ``NULL`` is null, quoted ``'NULL'`` is text.  Integer
columns take an optional minus and digits, quoted or not, within the
column's type; timestamps take a quoted ``yyyy-MM-dd HH:mm:ss`` read as UTC.
Tuples that fail get a reason instead of a row: ``field_count`` when the
number of fields differs from the column list, ``bad_value`` when a field
does not convert, and a line that ends before its last tuple closes (or has
other text after it) adds one ``truncated`` entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipstat.schema import CATEGORY_COLUMNS, VIDEO_COLUMNS

VIDEO_TABLE = "weekly_videos"
CATEGORY_TABLE = "video_categories"

# Column lists assumed when an INSERT names none, per target table.
DUMP_TABLES: dict[str, list[tuple[str, T.DataType, str]]] = {
    VIDEO_TABLE: VIDEO_COLUMNS,
    CATEGORY_TABLE: CATEGORY_COLUMNS,
}

QUOTED = r"'(?:[^'\\]++|\\.|'')*+'"
TUPLE_BODY = r"(?:" + QUOTED + r"|[^'()]++)*+"
TARGET_RE = r"^INSERT INTO `([^`]+)`"
HEADER_RE = r"(?s)^INSERT INTO `([^`]+)`\s*+(?:\(([^)]*+)\)\s*+)?VALUES\s*+"
TUPLE_RE = r"(?s)\G(?:^|\s*+,)\s*+\(" + TUPLE_BODY + r"\)"
FIELD_RE = r"(?s)\G(?:^|,)\s*+(?:" + QUOTED + r"|[^,']*+)\s*+"
ESCAPE_TOKEN_RE = r"(?s)\\.|''|[^\\']++"
STATEMENT_END_RE = r"^\s*;\s*$"
INTEGER_RE = r"^-?[0-9]+\z"
DATETIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss Z"

# Characters that a backslash escape stands for; any other escaped
# character stands for itself.
ESCAPES = {"0": "\x00", "b": "\b", "n": "\n", "r": "\r", "t": "\t", "Z": "\x1a"}

REASON_FIELD_COUNT = "field_count"
REASON_BAD_VALUE = "bad_value"
REASON_TRUNCATED = "truncated"


def sql_literal(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def unescape_sql(inner: str) -> str:
    """SQL that decodes the text between a literal's quotes in one pass.

    The text is split into backslash pairs, doubled quotes and plain runs,
    each token is mapped, and the tokens are joined again; replacing escapes
    one after another would corrupt sequences such as ``\\\\n``.  Text
    with neither a backslash nor a quote is returned as it is.  ``inner`` is
    a SQL expression; quotes and backslashes are written as ``char(39)`` and
    ``char(92)``.  ``translate`` drops characters mapped to NUL, so ``\\0``
    is decoded apart.
    """
    codes = "".join(c for c in ESCAPES if ESCAPES[c] != "\x00")
    chars = ", ".join(f"char({ord(ESCAPES[c])})" for c in codes)
    backslash, quote = "char(92)", "char(39)"
    decode = (
        f"CASE WHEN t = concat({backslash}, '0') THEN char(0) "
        f"WHEN startswith(t, {backslash}) THEN translate(substring(t, 2, 1), '{codes}', concat({chars})) "
        f"WHEN t = concat({quote}, {quote}) THEN {quote} ELSE t END"
    )
    tokens = f"regexp_extract_all({inner}, {sql_literal(ESCAPE_TOKEN_RE)}, 0)"
    return (
        f"CASE WHEN NOT (contains({inner}, {backslash}) OR contains({inner}, {quote})) THEN {inner} "
        f"ELSE array_join(transform({tokens}, t -> {decode}), '') END"
    )


def _line_tuples(lines: DataFrame, tables: list[str]) -> DataFrame:
    """One row per tuple (or cut-off tail) of the INSERT lines of ``tables``."""
    prefixes = [F.col("line").startswith(f"INSERT INTO `{t}`") for t in tables]
    wanted = prefixes[0]
    for p in prefixes[1:]:
        wanted = wanted | p
    text = F.regexp_replace(F.col("line"), r"\r$", "")
    parsed = (
        _spread(lines.where(wanted))
        .select("file_name", "line_no", text.alias("text"))
        .select(
            "file_name",
            "line_no",
            "text",
            F.regexp_extract("text", HEADER_RE, 0).alias("header"),
            F.regexp_extract("text", TARGET_RE, 1).alias("table_name"),
            F.regexp_extract("text", HEADER_RE, 2).alias("column_list"),
        )
        # A line cut off before VALUES has no header; all of it is the tail.
        .where(F.col("table_name").isin(tables))
        .select(
            "file_name",
            "line_no",
            "table_name",
            "column_list",
            F.col("text").substr(F.length("header") + 1, F.length("text")).alias("rest"),
        )
    )
    # The tuples are matched once, with the comma and white space before each;
    # as each match starts where the previous one ended, their lengths give the
    # text they cover and hence the tail after them.
    found = parsed.select(
        "file_name",
        "line_no",
        "table_name",
        "column_list",
        "rest",
        F.expr(f"regexp_extract_all(rest, {sql_literal(TUPLE_RE)}, 0)").alias("tuples"),
    ).select(
        "file_name",
        "line_no",
        "table_name",
        "column_list",
        "tuples",
        F.expr(
            "substr(rest, aggregate(tuples, 0, (acc, b) -> acc + length(b)) + 1)"
        ).alias("tail"),
    )
    entries = (
        "transform(tuples, (body, i) -> named_struct("
        "'tuple_no', CAST(i + 1 AS INT), 'body', "
        "substr(body, instr(body, '(') + 1, length(body) - instr(body, '(') - 1), 'truncated', false))"
    )
    cut = (
        "array(named_struct('tuple_no', CAST(size(tuples) + 1 AS INT), "
        "'body', tail, 'truncated', true))"
    )
    all_entries = F.expr(
        f"CASE WHEN tail RLIKE {sql_literal(STATEMENT_END_RE)} THEN {entries} "
        f"ELSE concat({entries}, {cut}) END"
    )
    tuples_df = found.select(
        "file_name",
        "line_no",
        "table_name",
        "column_list",
        F.inline(all_entries),
    )
    return tuples_df


def _spread(wanted: DataFrame) -> DataFrame:
    """Deal INSERT lines evenly over the session's shuffle partitions.

    Parsing costs far more than reading and moving a line, and dumps often
    come in few splits or with all INSERT lines together.
    """
    return wanted.repartition(int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _convert_sql(i: int, dtype: T.DataType) -> str:
    """SQL for the typed value of field ``i`` from its decoded text.

    Reads ``_q<i>`` (quoted), ``_null<i>`` (unquoted NULL) and ``_text<i>``
    (the decoded text); null when the field is NULL or does not convert.
    """
    quoted, is_null, text = f"_q{i}", f"_null{i}", f"_text{i}"
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return (
            f"CASE WHEN NOT {is_null} AND {text} RLIKE {sql_literal(INTEGER_RE)} "
            f"THEN try_cast({text} AS {dtype.simpleString().upper()}) END"
        )
    if isinstance(dtype, T.TimestampType):
        return (
            f"CASE WHEN {quoted} AND {text} RLIKE {sql_literal(DATETIME_RE)} "
            f"THEN try_to_timestamp(concat({text}, ' +0000'), {sql_literal(DATETIME_FORMAT)}) END"
        )
    return f"CAST(CASE WHEN NOT {is_null} THEN {text} END AS {dtype.simpleString().upper()})"


def parse_tables(
    lines: DataFrame, tables: dict[str, list[tuple[str, T.DataType, str]]] = DUMP_TABLES
) -> DataFrame:
    """Every tuple of the tables' INSERT lines with its outcome, from one parse.

    Columns: table_name, file_name, line_no, tuple_no, raw, reason (null when
    the tuple loads), ``listed`` (the INSERT's column names) and one typed
    column for each column name of any table (null when the tuple's table lacks
    it, and when unlisted, NULL or not convertible).  Tables may share a column
    name if its type is the same.

    The typed values are produced inside one generator (``inline`` of a
    one-element array), so each field is decoded once even though the
    reason and the output both read it: a generator's output is not
    re-inlined into later projections or filters.
    """
    types: dict[str, T.DataType] = {}
    for own in tables.values():
        for name, dtype, _ in own:
            if types.setdefault(name, dtype) != dtype:
                raise ValueError(f"column {name} has different types in the tables")
    names = list(types)
    owners = {
        name: ", ".join(sql_literal(t) for t, own in tables.items() if name in [c for c, _, _ in own]) for name in names
    }
    entries = _line_tuples(lines, list(tables))
    default = "CASE table_name " + " ".join(
        f"WHEN {sql_literal(t)} THEN array({', '.join(sql_literal(n) for n, _, _ in own)})" for t, own in tables.items()
    ) + " END"
    staged = entries.select(
        "table_name",
        "file_name",
        "line_no",
        "tuple_no",
        "truncated",
        F.expr("CASE WHEN truncated THEN body ELSE concat('(', body, ')') END").alias("raw"),
        F.expr(
            f"CASE WHEN trim(column_list) = '' THEN {default} "
            "ELSE transform(split(column_list, ','), c -> replace(trim(c), '`', '')) END"
        ).alias("listed"),
        F.expr(f"regexp_extract_all(body, {sql_literal(FIELD_RE)}, 0)").alias("matches"),
        "body",
    ).select(
        "table_name",
        "file_name",
        "line_no",
        "tuple_no",
        "truncated",
        "raw",
        "listed",
        F.expr(
            "transform(matches, m -> trim(CASE WHEN startswith(m, ',') THEN substr(m, 2) ELSE m END))"
        ).alias("fields"),
        F.expr("aggregate(matches, 0, (acc, m) -> acc + length(m)) = length(body)").alias("covered"),
    )
    # Each stage reads the previous one's columns by name, so every field is
    # picked, then decoded, then converted exactly once.  The expressions are
    # written as SQL text: one call per column keeps plan building cheap.
    keep = ["table_name", "file_name", "line_no", "tuple_no", "raw", "listed", "truncated", "covered"]
    picked = staged.select(
        *keep,
        F.size("fields").alias("field_count"),
        *[
            F.expr(
                f"CASE WHEN table_name IN ({owners[name]}) AND array_position(listed, {sql_literal(name)}) > 0 THEN "
                f"try_element_at(fields, CAST(array_position(listed, {sql_literal(name)}) AS INT)) END"
            ).alias(f"_raw{i}")
            for i, name in enumerate(names)
        ],
        *[
            F.expr(
                f"table_name NOT IN ({owners[name]}) OR NOT array_contains(listed, {sql_literal(name)})"
            ).alias(f"_unlisted{i}")
            for i, name in enumerate(names)
        ],
    )
    flags = [f"_unlisted{i}" for i in range(len(names))]
    decoded = picked.select(
        *keep,
        "field_count",
        *flags,
        *[
            F.expr(f"coalesce(startswith(_raw{i}, char(39)), false)").alias(f"_q{i}")
            for i in range(len(names))
        ],
        *[
            F.expr(f"coalesce(_raw{i} = 'NULL', false)").alias(f"_null{i}")
            for i in range(len(names))
        ],
        *[
            F.expr(
                f"CASE WHEN startswith(_raw{i}, char(39)) THEN "
                + unescape_sql(f"substr(_raw{i}, 2, length(_raw{i}) - 2)")
                + f" ELSE _raw{i} END"
            ).alias(f"_text{i}")
            for i in range(len(names))
        ],
    )
    typed_fields = []
    for i, (name, dtype) in enumerate(types.items()):
        typed_fields.append(F.expr(_convert_sql(i, dtype)).alias(name))
        typed_fields.append(F.expr(f"_unlisted{i} OR _null{i}").alias(f"_empty{i}"))
    typed = decoded.select(
        *keep,
        "field_count",
        F.inline(F.array(F.struct(*typed_fields))),
    )
    all_ok = " AND ".join(f"(_empty{i} OR {name} IS NOT NULL)" for i, name in enumerate(names))
    reason = F.expr(
        f"CASE WHEN truncated THEN '{REASON_TRUNCATED}' "
        f"WHEN field_count != size(listed) THEN '{REASON_FIELD_COUNT}' "
        f"WHEN NOT covered OR NOT ({all_ok}) THEN '{REASON_BAD_VALUE}' END"
    )
    return typed.select(
        "table_name", "file_name", "line_no", "tuple_no", "raw", "listed", reason.alias("reason"), *names
    )


def parse_table(
    lines: DataFrame, table: str, columns: list[tuple[str, T.DataType, str]] | None = None
) -> DataFrame:
    """``parse_tables`` for one table."""
    return parse_tables(lines, {table: DUMP_TABLES[table] if columns is None else columns})


def of_table(parsed: DataFrame, table: str) -> DataFrame:
    """The tuples of one table in what ``parse_tables`` returns."""
    return parsed.where(F.col("table_name") == table)


def accepted_rows(parsed: DataFrame, columns: list[tuple[str, T.DataType, str]]) -> DataFrame:
    """The loaded rows of a parsed table, in the table's column order."""
    return parsed.where(F.col("reason").isNull()).select(*[n for n, _, _ in columns])


def read_sql_dump(
    lines: DataFrame, table: str = VIDEO_TABLE, columns=None
) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of one table from a frame of dump lines.

    ``rows`` has the table's typed columns, unlisted columns null; repeated
    tuples give repeated rows.  ``rejects`` lists the tuples left out.
    """
    columns = DUMP_TABLES[table] if columns is None else columns
    parsed = parse_table(lines, table, columns)
    return accepted_rows(parsed, columns), rejects_of(parsed)


def rejects_of(parsed: DataFrame) -> DataFrame:
    """The tuples left out, with file, line, position and reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "table_name", "file_name", "line_no", "tuple_no", "reason", "raw"
    )


def dump_rejects(lines: DataFrame, tables: list[str] | None = None) -> DataFrame:
    """Rejected tuples of every table, with file, line, position and reason."""
    tables = list(DUMP_TABLES) if tables is None else tables
    return rejects_of(parse_tables(lines, {t: DUMP_TABLES[t] for t in tables}))


def category_rows(lines: DataFrame) -> DataFrame:
    """Distinct (tid, tname) pairs loaded from category INSERT lines."""
    parsed = parse_table(lines, CATEGORY_TABLE)
    return accepted_rows(parsed, CATEGORY_COLUMNS).distinct()


def with_load_time(parsed: DataFrame, load_time: Column) -> DataFrame:
    """Fill columns an INSERT omitted: the load time for ``insert_time``.

    Only an omitted column is filled; an explicit NULL stays null and a
    given value stays as given.  Other omitted columns are already null.
    """
    omitted = ~F.array_contains(F.col("listed"), F.lit("insert_time"))
    return parsed.withColumn(
        "insert_time",
        F.when(omitted & F.col("reason").isNull(), load_time).otherwise(F.col("insert_time")),
    )


def load_audit(lines: DataFrame) -> DataFrame:
    """Per dump file: lines, loaded video and category tuples, rejects, cut-off.

    Tuple outcomes of both tables are counted per file with one
    aggregation; files without INSERT lines get zeros.
    """
    loaded = lambda table: F.count_if((F.col("table_name") == table) & F.col("reason").isNull())
    per_file = parse_tables(lines).groupBy("file_name").agg(
        loaded(VIDEO_TABLE).alias("video_rows"),
        loaded(CATEGORY_TABLE).alias("category_rows"),
        F.count("reason").alias("reject_count"),
        F.max(F.col("reason") == REASON_TRUNCATED).alias("truncated"),
    )
    line_counts = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("line_count"))
    return line_counts.join(per_file, "file_name", "left").select(
        "file_name",
        "line_count",
        F.coalesce("video_rows", F.lit(0)).cast("bigint").alias("video_rows"),
        F.coalesce("category_rows", F.lit(0)).cast("bigint").alias("category_rows"),
        F.coalesce("reject_count", F.lit(0)).cast("bigint").alias("reject_count"),
        F.coalesce("truncated", F.lit(False)).alias("truncated"),
    )


def filled_video_tuples(lines: DataFrame, load_time: Column) -> DataFrame:
    """Loaded video tuples with omitted ``insert_time`` set to ``load_time``.

    Keeps the tuple's position (file, line, tuple) next to its columns.
    """
    parsed = with_load_time(parse_table(lines, VIDEO_TABLE), load_time)
    return parsed.where(F.col("reason").isNull())
