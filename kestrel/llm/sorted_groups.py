"""Walk the groups of rows that a partition holds next to each other."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from kestrel.shipping import ship_by_value


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """One table per run of rows with equal ``keys`` (which hold no nulls), across batch borders."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        change = np.zeros(batch.num_rows + 1, dtype=bool)
        change[-1] = True
        for key in keys:
            values = batch.column(key).to_numpy(zero_copy_only=False)
            change[1:-1] |= values[1:] != values[:-1]
            change[0] |= bool(held) and held[-1].column(key)[-1].as_py() != values[0]
        if change[0]:
            yield pa.Table.from_batches(held)
            held = []
        start = 0
        for end in np.flatnonzero(change[1:]) + 1:
            held.append(batch.slice(start, end - start))
            if end < batch.num_rows:
                yield pa.Table.from_batches(held)
                held = []
            start = end
    if held:
        yield pa.Table.from_batches(held)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows in tables of about a batch that never split a run of equal ``keys`` (which hold no nulls)."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        change = np.zeros(batch.num_rows, dtype=bool)
        for key in keys:
            values = batch.column(key).to_numpy(zero_copy_only=False)
            change[1:] |= values[1:] != values[:-1]
            change[0] |= bool(held) and held[-1].column(key)[-1].as_py() != values[0]
        if change.any():
            last = int(np.flatnonzero(change)[-1])
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held, batch = [], batch.slice(last)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


ship_by_value(__name__)
