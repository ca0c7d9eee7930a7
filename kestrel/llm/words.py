"""Vectorised word hashing of whole texts, straight from Arrow buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Texts are hashed in runs of about half a megabyte,
and a longer text in pieces that end at white space, so memory stays small
however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kestrel.shipping import ship_by_value

RUN_BYTES = 1 << 19
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_RNG = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_BASE = int(_RNG.integers(1, 2**60)) * 8 + 5
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_PLACE = _RNG.integers(1, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Run(NamedTuple):
    """The words of consecutive texts ``first`` .. ``first + len(counts) - 1``."""

    first: int
    bounds: np.ndarray  # words of text i: hashes[bounds[i]:bounds[i + 1]]
    hashes: np.ndarray
    starts: np.ndarray  # byte offsets in data
    ends: np.ndarray
    data: np.ndarray


def _powers(base: int, count: int, known: dict = {}) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64, kept for the next call."""
    if base not in known or len(known[base]) < count:
        steps = np.full(max(count, RUN_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known[base] = np.multiply.accumulate(steps)
    return known[base][:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _hash_run(data: np.ndarray, cuts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word; a word never crosses a cut."""
    inside = ~SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= SPACE[data[:-1]]
    last[:-1] &= SPACE[data[1:]]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * _powers(_BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(data) + 1)[starts]
    return mix(hashes + (ends - starts).astype(np.uint64)), starts, ends


def _pieces(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of pieces of one long text, each ending at white space."""
    at = 0
    while at < len(data):
        end = min(at + RUN_BYTES, len(data))
        while end < len(data):
            gaps = np.flatnonzero(SPACE[data[at:end]])
            if gaps.size:
                end = at + int(gaps[-1]) + 1
                break
            end = min(end + RUN_BYTES, len(data))
        yield at, end
        at = end


def text_bounds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins and ends; nulls are empty."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8), offsets.astype(np.int64)


def word_runs(texts: pa.Array, lower: bool = False) -> Iterator[Run]:
    """Hash the words of every text; with ``lower`` the letters A-Z count as a-z."""
    codes = _LOWER_CODES if lower else _BYTE_CODES
    data, offsets = text_bounds(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + RUN_BYTES, "right")) - 1)
        part, cuts = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        if len(part) <= RUN_BYTES:
            hashes, starts, ends = _hash_run(part, cuts, codes)
        else:
            found = [(_hash_run(part[a:b], cuts[:0], codes), a) for a, b in _pieces(part)]
            hashes = np.concatenate([x[0] for x, _ in found])
            starts, ends = (np.concatenate([x[k] + a for x, a in found]) for k in (1, 2))
        yield Run(first, np.searchsorted(starts, cuts), hashes, starts, ends, part)
        first = last


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words."""
    count = max(0, len(hashes) - size + 1)
    total = np.full(count, size, dtype=np.uint64)
    for place in range(size if count else 0):
        total += hashes[place:place + count] * _PLACE[place]
    return mix(total)


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """Each text's sorted distinct hashes of ``size``-word shingles, A-Z lower-cased.

    A text with fewer words gives its whole word sequence as one shingle; one
    without words, or null, gives none.
    """
    for run in word_runs(texts, lower=True):
        grams = windows(run.hashes, size)
        for a, b in zip(run.bounds[:-1].tolist(), run.bounds[1:].tolist()):
            found = np.sort(grams[a:b - size + 1] if b - a >= size else windows(run.hashes[a:b], b - a)[:b - a])
            if len(found) > 1:
                found = found[np.concatenate(([True], found[1:] != found[:-1]))]
            yield found


ship_by_value(__name__)
