"""Languages of documents and web pages, against the same evidence weighed in plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from clipstat.llm import languages, queries

SAID = {
    "de": "der schnelle braune Fuchs springt über den faulen Hund und schläft dann",
    "en": "the quick brown fox jumps over the lazy dog and then it sleeps there",
    "es": "el rápido zorro marrón salta sobre el perro perezoso y luego duerme",
    "fr": "le rapide renard brun saute par dessus le chien paresseux puis il dort",
}
CLASSES = [*languages.LANGUAGES, languages.UNKNOWN]


def _cells(text):
    """Hashed letter triples without two spaces in a row."""
    letters = [b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in (text or "").encode()]
    for a, b, c in zip(letters, letters[1:], letters[2:]):
        if (a, b) != (32, 32) and (b, c) != (32, 32):
            yield ((a << 16 | b << 8 | c) * 0x9E3779B1 % 2**32) >> 17


def _shares(logs):
    weights = [math.exp(v - max(logs)) for v in logs]
    return [w / sum(weights) for w in weights]


def _smoothed(own, wider):
    return [(o + 20 * w) / (sum(own) + 20) for o, w in zip(own, wider)]


def _plainly(rows):
    """Probability of each class for rows of (id, text, declared, host)."""
    tag = lambda declared: (declared or "")[:2].lower() if (declared or "")[:2].lower() in SAID else ""
    counts = {name: defaultdict(lambda: 0.5) for name in SAID}
    for _, text, declared, _ in rows:
        for cell in _cells(text) if tag(declared) else ():
            counts[tag(declared)][cell] += 1
    totals = {name: languages.CELLS / 2 + sum(n - 0.5 for n in own.values()) for name, own in counts.items()}
    letters = []
    for _, text, _, _ in rows:
        cells = list(_cells(text))
        logs = [sum(math.log(counts[name].get(c, 0.5) / totals[name]) for c in cells) for name in SAID]
        letters.append([v / (1 + len(cells) / 200) for v in [*logs, -math.log(languages.CELLS) * len(cells)]])
    by = defaultdict(lambda: [0.0] * len(CLASSES))
    for (_, _, declared, host), logs in zip(rows, letters):
        suffix = (host or "").rpartition(".")[2] if "." in (host or "") else ""
        for key in ("host", host), ("suffix", suffix), ("all",), ("tag", tag(declared)):
            by[key] = [a + b for a, b in zip(by[key], _shares(logs))]
    everywhere = _smoothed(by["all",], [1 / len(CLASSES)] * len(CLASSES))
    tags = ["", *SAID]
    for (number, _, declared, host), logs in zip(rows, letters):
        suffix = (host or "").rpartition(".")[2] if "." in (host or "") else ""
        prior = _smoothed(by["host", host], _smoothed(by["suffix", suffix], everywhere))
        told = [(by["tag", tag(declared)][i] + 1) / sum(by["tag", t][i] + 1 for t in tags) for i in range(len(CLASSES))]
        yield number, _shares([a + math.log(b) + math.log(c) for a, b, c in zip(logs, prior, told)])


def test_languages_match_evidence_weighed_plainly(spark):
    rows = []
    for i in range(60):
        name = list(SAID)[i % 4]
        words = SAID[name].split()
        declared = [name, name.upper() + "-XX", None, "xx", "en"][i % 5]
        rows.append((i, " ".join(words[i % 7 :][: 1 + i % 9]), declared, [f"a.{name}", f"b.{name}", None, "plain", "c.org"][i % 5]))
    rows += [(100, "", "de", "a.de"), (101, None, "fr", None), (102, "12 + 3", None, "a.es")]
    frame = spark.createDataFrame(rows, "n long, t string, l string, h string")
    found = {r["n"]: r for r in languages.identify(frame, "n", "t", "l", "h").collect()}
    assert len(found) == len(rows)
    for number, shares in _plainly(rows):
        row = found[number]
        if number >= 100:
            assert (row["language"], row["probability"], row["accepted"]) == (languages.UNKNOWN, 0.0, False)
        else:
            assert row["probability"] == pytest.approx(max(shares), abs=1e-4)
            assert shares[CLASSES.index(row["language"])] == pytest.approx(max(shares), abs=1e-4)


def test_pages_are_read_without_their_markup(spark, scratch):
    # Made-up pages: scripts, comments and tags in another language than the text.
    page = '<html class="x" LANG="{0}-AT"><head><script>{2}</script></head><!-- {2} --><p title="{2}">{1}</p></html>'
    names = list(SAID)
    pages = [(i, f"https://www{i}.{names[i % 4]}/p", page.format(names[i % 4], SAID[names[i % 4]], SAID[names[i % 4 - 1]] * 3)) for i in range(40)]
    pages += [(50, None, None), (51, "no address", ""), (52, "http://x.de", "<p></p>"), (53, None, f"<b>{SAID['fr']}</b>")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    found = {r["page_id"]: r for r in queries.page_languages(spark, scratch).collect()}
    assert {i: found[i]["language"] for i in range(40)} == {i: names[i % 4] for i in range(40)}
    assert (found[5]["declared"], found[5]["host"]) == ("en-AT", "www5.en")
    assert [found[i]["language"] for i in (50, 51, 52, 53)] == [languages.UNKNOWN] * 3 + ["fr"]
