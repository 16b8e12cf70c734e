"""Whole groups out of a sorted stream of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, least: int = 1) -> Iterator[pa.Table]:
    """Tables of complete groups from batches sorted by the integer column ``key``.

    Each table holds at least ``least`` rows, as far as there are any; a group
    is never cut.  Callers bound the size of a group before the shuffle.
    """
    held: list[pa.RecordBatch] = []
    rows, last = 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        begins = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        cut = int(begins[-1]) if len(begins) else 0
        if held and (cut or keys[0] != last) and rows + cut >= least:
            head = [batch.slice(0, cut)] if cut else []
            yield pa.Table.from_batches([*held, *head])
            held, rows, batch = [], 0, batch.slice(cut)
        elif not held and cut >= least:
            yield pa.Table.from_batches([batch.slice(0, cut)])
            batch = batch.slice(cut)
        held.append(batch)
        rows += batch.num_rows
        last = keys[-1]
    if held:
        yield pa.Table.from_batches(held)


def group_starts(keys: np.ndarray) -> np.ndarray:
    """First row of each group of equal neighbours, and the number of rows at the end."""
    if not len(keys):
        return np.zeros(1, np.int64)
    return np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
