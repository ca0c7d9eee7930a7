"""Frequent words and the rarer spellings that lie one letter away from them.

A word's letters, counted, are a binary vector: one place for the first ``e``,
one for the second, and so on.  Replacing a letter changes at most two places,
adding or dropping one changes a single place.  The places are dealt to ``PARTS``
parts, so two near words of equal length agree on all parts but two, and words
whose lengths differ by one on all parts but one.  Every choice of parts gives a
signature; words that share one are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.scratch import Scratch
from kestrel.llm.words import mix
from kestrel.shipping import ship_by_value

LEAST_LETTERS, LEAST_COUNT, LEAST_RATIO = 6, 5, 5
PARTS = 7
LETTERS = "A-Za-zÀ-ÿ"
LOWER = {upper: upper + 32 for upper in range(65, 91)}
SLICE = 1 << 20  # characters of a text searched at once
KEPT = 200_000  # words that a task counts before it passes them on
CELLS = 1 << 21


def _counts(least_letters: int):
    words, other = re.compile(f"[{LETTERS}]{{{least_letters},}}"), re.compile(f"[^{LETTERS}]")

    def send(found: Counter) -> pa.RecordBatch:
        return pa.record_batch({"word": [word.translate(LOWER) for word in found], "n": pa.array(found.values(), pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text in batch.column(0):
                text, start = text.as_py() or "", 0
                while start < len(text):
                    gap = other.search(text, start + SLICE)
                    end = gap.start() if gap else len(text)
                    found.update(words.findall(text, start, end))
                    start = end
                if len(found) > KEPT:
                    yield send(found)
                    found = Counter()
        if found:
            yield send(found)
    return run


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n``: how often the runs of Latin letters in ``text`` occur, A-Z lower-cased.

    Shorter and rarer words are left out.  A null text has none.
    """
    return (docs.select("text").mapInArrow(_counts(least_letters), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def signatures(words: list[str]) -> np.ndarray:
    """A row of signatures per word, for words of one length."""
    length = len(words[0])
    letters = np.sort(np.array(words, f"U{length}").view(np.uint32).reshape(len(words), length), 1).astype(np.uint64)
    place = np.arange(length)
    new = np.ones(letters.shape, bool)
    new[:, 1:] = letters[:, 1:] != letters[:, :-1]
    often = (place - np.maximum.accumulate(np.where(new, place, 0), 1)).astype(np.uint64)
    codes = mix(letters + (often << np.uint64(32)) + np.uint64(1))
    part = codes % np.uint64(PARTS)
    sums = np.stack([np.where(part == i, codes, np.uint64(0)).sum(1, dtype=np.uint64) for i in range(PARTS)], 1)
    total, found = sums.sum(1, dtype=np.uint64), []
    for number, left_out in enumerate([*combinations(range(PARTS), 2), *combinations(range(PARTS), 1)]):
        agreed = total - sums[:, list(left_out)].sum(1, dtype=np.uint64)
        # With one part left out, words of lengths n and n + 1 meet under n.
        for size in [length] if len(left_out) == 2 else [length, length - 1]:
            found.append(mix(agreed + np.uint64(number << 40 | size)))
    return np.stack(found, 1).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column("word").to_pylist()
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            step = max(1, CELLS // (int(length) + 40))
            for start in range(0, len(rows), step):
                part = rows[start:start + step]
                keys = signatures([words[i] for i in part])
                again = batch.take(pa.array(np.repeat(part, keys.shape[1])))
                yield pa.record_batch([pa.array(keys.ravel()), *again.columns], names=["key", "word", "n"])


def near_words(counts: DataFrame) -> DataFrame:
    """``word, other, other_n``: all pairs of words that differ by one letter added, dropped or replaced, both ways."""
    signed = counts.select("word", "n").mapInArrow(_sign, "key long, word string, n long")
    other = signed.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    near = F.levenshtein("word", "other", 1) == 1
    pairs = signed.join(other.hint("merge"), "key").where((F.col("word") < F.col("other")) & near).drop("key").distinct()
    return pairs.select("word", "other", "other_n").union(pairs.select("other", "word", "n"))


def spelling_forms(counts: DataFrame) -> DataFrame:
    """The usual form of every word: a row per row of ``counts(word, n)``.

    A word's ``form`` is the most frequent word near it (of equals the first in
    code-point order), if that occurs ``LEAST_RATIO`` times as often; else null.
    ``root`` is where following forms ends, the word itself if it has none.
    ``n_near`` counts its near words, ``form_n`` is the form's ``n``.  Words must be
    distinct and not null.
    """
    scratch = Scratch(counts.sparkSession, "spelling-forms")
    # Word tables compress well: sent whole to every task, a small file would fill the driver. They are merged instead.
    merged = lambda words: words.hint("merge")
    counts = scratch.save(counts.select("word", "n"))
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word"))).alias("best")
    near = scratch.save(near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best))
    taken = -F.col("best.n") >= LEAST_RATIO * F.col("n")
    named = scratch.save(counts.join(merged(near), "word", "left").select(
        "word", "n", F.when(taken, F.col("best.word")).alias("form"), F.when(taken, -F.col("best.n")).alias("form_n"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near")))
    # A form occurs several times as often as its word, so chains are short; each pass doubles the steps taken.
    roots = scratch.save(named.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not roots.join(merged(ahead), "root", "left_semi").limit(1).count():
            break
        moved = scratch.save(roots.join(merged(ahead), "root", "left").select("word", F.coalesce("next", "root").alias("root")))
        scratch.drop(roots)
        roots = moved
    return named.join(merged(roots), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


ship_by_value(__name__)
