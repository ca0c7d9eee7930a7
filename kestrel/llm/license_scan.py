"""License notices in running text, found by MinHash and confirmed word by word.

Windows of consecutive 5-word shingles slide over each text, one shingle at a
time, in lengths of powers of two.  A notice is looked for in windows at most
twice as long as itself; ``HASHES`` bands of one MinHash row each then meet with
a probability of over 0.999 where a window holds 0.8 of the notice.  Windows that
meet a notice are compared with it exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kestrel.llm.license_texts import license_notices
from kestrel.llm.words import mix, shingle_sets, windows, word_runs
from kestrel.shipping import ship_by_value

SHINGLE_WORDS = 5
LEAST_CONTAINED = 0.8
HASHES = 16
SLOT_BITS = 20
MOST_NOTICES = 10_000
SEEDS = mix(np.arange(1, HASHES + 1, dtype=np.uint64))

NOTICES = license_notices()


def _wordings(notice: str) -> list[str]:
    """The notice, and with other final punctuation if that alone would hide it."""
    if len(notice.split()) - SHINGLE_WORDS + 1 >= 1 / (1 - LEAST_CONTAINED):
        return [notice]
    return [notice.rstrip(".,;:") + end for end in ("", ".", ",", ";", ":")]


def _meets(grams: np.ndarray, at: int, seed: np.uint64, span: int) -> bool:
    """Whether the shingle ``at`` is the minimum of a window of ``span`` shingles, or of one that the text's end cuts."""
    first = max(0, at - span + 1)
    near = mix(grams[first:at + span] ^ seed)
    lower = np.flatnonzero(near < near[at - first])
    place = int(np.searchsorted(lower, at - first))
    return place == len(lower) or lower[place] - (lower[place - 1] + 1 if place else 0) >= span


def _best_window(grams: np.ndarray, wanted: np.ndarray, span: int) -> tuple[float, int]:
    """The largest share of ``wanted`` in a window of ``span`` shingles, and where the first such window starts."""
    place = np.minimum(np.searchsorted(wanted, grams), len(wanted) - 1)
    at = np.flatnonzero(wanted[place] == grams)
    order = np.argsort(place[at], kind="stable")
    again = np.flatnonzero(np.diff(place[at][order]) == 0)
    # A shingle counts in the windows that hold it but not the one before it of the same kind.
    since = np.maximum(at - span + 1, 0)
    since[order[again + 1]] = np.maximum(since[order[again + 1]], at[order[again]] + 1)
    counts = np.cumsum(np.bincount(since, minlength=len(grams) + 1) - np.bincount(at + 1, minlength=len(grams) + 1))
    start = int(np.argmax(counts))
    return int(counts[start]) / len(wanted), start


def _find(notices: dict[str, str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    wordings = [(name, text) for name in sorted(notices) for text in _wordings(notices[name])]
    names = [name for name, _ in wordings]
    sets = list(shingle_sets(pa.array([text for _, text in wordings]), SHINGLE_WORDS))
    spans = [1 << (len(x) - 1).bit_length() for x in sets]
    bands: dict[int, list[tuple[int, int]]] = {}  # by shingle: the notices, and the bands in which it is their minimum
    for notice, grams in enumerate(sets):
        for number, seed in enumerate(SEEDS):
            bands.setdefault(int(grams[mix(grams ^ seed).argmin()]), []).append((notice, number))
    least = np.sort(np.array(list(bands), np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(1 << SLOT_BITS, bool)
        known[least >> np.uint64(64 - SLOT_BITS)] = True
        for batch in batches:
            ids, rows = batch.column("doc_id"), []
            for words in word_runs(batch.column("text"), lower=True):
                grams = windows(words.hashes, SHINGLE_WORDS)
                hits = np.flatnonzero(known[grams >> np.uint64(64 - SLOT_BITS)])
                hits = hits[np.isin(grams[hits], least)]
                texts = np.searchsorted(words.bounds, hits, "right") - 1
                met: set[tuple[int, int]] = set()
                best: dict[tuple[int, str], tuple[float, int]] = {}
                for text, at in zip(texts.tolist(), hits.tolist()):
                    first, end = int(words.bounds[text]), int(words.bounds[text + 1]) - SHINGLE_WORDS + 1
                    for notice, number in bands[int(grams[at])] if at < end else ():
                        if (text, notice) in met or not _meets(grams[first:end], at - first, SEEDS[number], spans[notice]):
                            continue
                        met.add((text, notice))
                        share, start = _best_window(grams[first:end], sets[notice], spans[notice])
                        if share >= LEAST_CONTAINED and share > best.get((text, names[notice]), (0.0, 0))[0]:
                            best[text, names[notice]] = share, start
                rows += [(ids[words.first + text].as_py(), name, share, at) for (text, name), (share, at) in best.items()]
            if rows:
                yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int64(), pa.string(), pa.float64(), pa.int64()))],
                                      names=["doc_id", "license", "contained", "first_word"])
    return run


def find_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES) -> DataFrame:
    """License notices in each document: ``doc_id``, ``license``, ``contained`` and ``first_word``.

    A row per document and notice of which one window holds 0.8 of the 5-word
    shingles or more, with the best such share and the word at which its window
    starts.  A-Z count as a-z, and short notices may end in any of ``.,;:`` or none.
    Notices of fewer than five words can't be looked
    for.  Documents without notices, and null texts, give no row; repeated
    documents give repeated rows.
    """
    if len(notices) > MOST_NOTICES or any(len(x.split()) < SHINGLE_WORDS for x in notices.values()):
        raise ValueError(f"expected at most {MOST_NOTICES} notices of {SHINGLE_WORDS} words or more")
    return docs.select("doc_id", "text").mapInArrow(_find(notices), "doc_id long, license string, contained double, first_word long")


ship_by_value(__name__)
