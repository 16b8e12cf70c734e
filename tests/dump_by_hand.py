"""A plain-Python reading of dump INSERT lines, written independently of the
Spark parser, character by character, to check it against."""

from __future__ import annotations

import datetime as dt
import re

HEADER = re.compile(r"INSERT INTO `([^`]+)`\s*(?:\(([^)]*)\)\s*)?VALUES\s*", re.S)
ESC = {"0": "\x00", "b": "\b", "n": "\n", "r": "\r", "t": "\t", "Z": "\x1a"}
INT_BOUNDS = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


class Cut(Exception):
    pass


def _quoted(text: str, i: int) -> int:
    """Index just past the closing quote of the literal starting at ``i``."""
    j = i + 1
    while j < len(text):
        c = text[j]
        if c == "\\":
            j += 2
        elif c == "'":
            if j + 1 < len(text) and text[j + 1] == "'":
                j += 2
            else:
                return j + 1
        else:
            j += 1
    raise Cut()


def _decode(body: str) -> str:
    out, j = [], 0
    while j < len(body):
        c = body[j]
        if c == "\\" and j + 1 < len(body):
            out.append(ESC.get(body[j + 1], body[j + 1]))
            j += 2
        elif c == "'" and j + 1 < len(body) and body[j + 1] == "'":
            out.append("'")
            j += 2
        else:
            out.append(c)
            j += 1
    return "".join(out)


def _tuple(text: str, i: int):
    """Fields of the tuple opening at ``i`` and the index past its ')'.

    A field is ('q', text) for a quoted literal, ('u', text) otherwise, or
    None when the tuple's text is malformed.
    """
    fields, j, ok = [], i + 1, True
    while True:
        while j < len(text) and text[j] == " ":
            j += 1
        if j >= len(text):
            raise Cut()
        if text[j] == "'":
            end = _quoted(text, j)
            fields.append(("q", text[j + 1 : end - 1]))
            j = end
        else:
            k = j
            while k < len(text) and text[k] not in ",()'":
                k += 1
            if k >= len(text):
                raise Cut()
            fields.append(("u", text[j:k].strip()))
            j = k
        while j < len(text) and text[j] == " ":
            j += 1
        if j >= len(text):
            raise Cut()
        if text[j] == ",":
            j += 1
            continue
        if text[j] == ")":
            return (fields if ok else None), j + 1
        # Text after a literal inside the tuple: skip to the closing paren.
        ok = False
        while j < len(text) and text[j] != ")":
            if text[j] == "'":
                j = _quoted(text, j)
            elif text[j] == "(":
                raise Cut()
            else:
                j += 1
        if j >= len(text):
            raise Cut()


def _convert(field, kind):
    quoted, raw = field
    if not quoted == "q" and raw == "NULL":
        return True, None
    text = _decode(raw) if quoted == "q" else raw
    if kind in INT_BOUNDS:
        if not re.fullmatch(r"-?[0-9]+", text):
            return False, None
        value = int(text)
        lo, hi = INT_BOUNDS[kind]
        return (lo <= value <= hi), value
    if kind == "timestamp":
        if quoted != "q" or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", text):
            return False, None
        try:
            return True, dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return False, None
    return True, text


def parse_lines(lines, table: str, columns: list[tuple[str, str]]):
    """(rows, rejects) for ``table``; ``columns`` are (name, kind) pairs."""
    rows, rejects = [], []
    names = [n for n, _ in columns]
    kinds = dict(columns)
    for file_name, line_no, line in lines:
        text = line[:-1] if line.endswith("\r") else line
        m = HEADER.match(text)
        if not m and text.startswith(f"INSERT INTO `{table}`"):  # cut off before VALUES
            rejects.append((table, file_name, line_no, 1, "truncated"))
        if not m or m.group(1) != table or not text.startswith(f"INSERT INTO `{table}`"):
            continue
        listed = names if not (m.group(2) or "").strip() else [c.strip().strip("`") for c in m.group(2).split(",")]
        i, k = m.end(), 0
        while True:
            if text[i:i + 1] != "(":
                if text[i:].strip() != ";":
                    rejects.append((table, file_name, line_no, k + 1, "truncated"))
                break
            try:
                fields, i = _tuple(text, i)
            except Cut:
                rejects.append((table, file_name, line_no, k + 1, "truncated"))
                break
            k += 1
            if fields is not None and len(fields) != len(listed):
                rejects.append((table, file_name, line_no, k, "field_count"))
            else:
                values, good = {}, fields is not None
                for name, field in zip(listed, fields or []):
                    if name in kinds:
                        ok, value = _convert(field, kinds[name])
                        good = good and ok
                        values[name] = value
                if good:
                    rows.append((file_name, line_no, k, tuple(values.get(n) for n in names)))
                else:
                    rejects.append((table, file_name, line_no, k, "bad_value"))
            if text[i:i + 1] == ",":
                i += 1
    return rows, rejects
