"""Small invented documents for the tests, with the odd rows that real tables have."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented(seed: int, count: int = 60, words: int = 60) -> list[tuple]:
    """Documents of random made-up words: copies, near copies, nulls, empty texts, repeated rows."""
    draw = random.Random(seed)
    stock = ["".join(draw.choices("abcdeéü", k=draw.randint(1, 7))) for _ in range(400)]
    texts: list[str | None] = []
    for i in range(count):
        kind = draw.random()
        if texts and kind < 0.15:
            texts.append(draw.choice(texts))
        elif texts and kind < 0.4 and (old := draw.choice(texts)):
            cut = old.split(" ")
            for _ in range(draw.randint(1, 3)):
                cut[draw.randrange(len(cut))] = draw.choice(stock).upper()
            texts.append(" ".join(cut))
        elif kind < 0.45:
            texts.append(draw.choice([None, "", " \n\t ", "one", "Aa aA aa AA"]))
        else:
            size = draw.choice([3, 12, words, 4 * words])
            texts.append(draw.choice(["", "  "]) + draw.choice([" ", "\n"]).join(draw.choices(stock, k=size)))
    rows = [
        (i, t, draw.choice(["en", "de", None]), draw.choice(["a", "a", "a", "b", "é", None]), len(t or ""))
        for i, t in enumerate(texts)
    ]
    return rows
