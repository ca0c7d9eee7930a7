"""Removal of long word sequences that already occur earlier in the corpus.

Every window of 20 consecutive words is an edge between two 19-word nodes of a
De Bruijn graph.  Neighbouring windows with the same smallest 8-word gram form a
*path*, so about seven windows travel as one row.  Equal windows always lie on
paths with the same smallest gram; therefore

- of equal paths only the earliest can hold first occurrences: the others go
  whole, without looking at their windows;
- where all paths of a gram are equal, nothing branches and the first one stays;
- where paths of one gram differ, the earliest of each kind is expanded into its
  windows, read back from the source text, and the windows are compared.  So is
  a path that repeats itself, as in a text that says one line over and over.

Rows are range-partitioned by gram, path and place, so copies of one passage in
any number of documents spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.scratch import Scratch
from kestrel.llm.words import mix, windows, word_runs
from kestrel.shipping import ship_by_value

WINDOW = 20
GRAM = 8
GRAMS = WINDOW - GRAM + 1
TAG_BITS = 32
STEP = 0x9E3779B97F4A7C15 | 1
PLACES = "key long, path long, doc long, at long, length long, loops long"


def _path_hashes(edges: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Hash of each run edges[first:first + length]."""
    powers = np.full(len(edges) + 1, STEP, np.uint64)
    powers[0] = 1
    inverse = np.full(len(edges) + 1, pow(STEP, -1, 2**64), np.uint64)
    inverse[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(edges * np.multiply.accumulate(powers)[:-1])])
    return mix((sums[first + length] - sums[first]) * np.multiply.accumulate(inverse)[first] + length.astype(np.uint64))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The paths of each text: smallest gram, hash, document, place and number of windows."""
    for batch in batches:
        docs, tags = (batch.column(name).to_numpy() for name in ("doc", "tag"))
        for run in word_runs(batch.column("text")):
            edges = windows(run.hashes, WINDOW)
            if not len(edges):
                continue
            grams = windows(run.hashes, GRAM)
            least = grams[:len(edges)].copy()
            loops = np.zeros(len(edges) + 1, np.int64)
            for step in range(1, GRAMS):
                np.minimum(least, grams[step:step + len(edges)], out=least)
                loops[1:-step] |= edges[step:] == edges[:-step]
            loops = np.cumsum(loops)
            text = np.repeat(np.arange(len(run.bounds) - 1), np.diff(run.bounds))
            whole = text[:len(edges)] == text[WINDOW - 1:]
            begins = np.concatenate(([True], (least[1:] != least[:-1]) | (text[1:len(edges)] != text[:len(edges) - 1]))) & whole
            first = np.flatnonzero(begins)
            ends = np.flatnonzero(whole & np.concatenate((begins[1:] | ~whole[1:], [True]))) + 1
            text = text[first]
            yield pa.record_batch({
                "key": least[first].view(np.int64), "path": _path_hashes(edges, first, ends - first).view(np.int64),
                "doc": docs[run.first + text], "at": (first - run.bounds[text]) << TAG_BITS | tags[run.first + text],
                "length": ends - first, "loops": ((loops[ends] > loops[first]) | (ends - first > GRAMS)).astype(np.int64)})


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort out rows that come ordered by key, path and place.

    ``kind`` 0: not the first of its path, to be removed.  1: the first of its
    path, which needs a look at its windows.  2: the first of its path in this
    partition, where the key may go on in a neighbouring partition.  Of equal
    places, which come from repeated rows of one document, one counts.
    """
    def settle(rows: np.ndarray, edge: bool) -> pa.RecordBatch:
        new_key = np.concatenate(([True], rows[0, 1:] != rows[0, :-1]))
        new_path = new_key | np.concatenate(([True], rows[1, 1:] != rows[1, :-1]))
        new_place = new_path | np.concatenate(([True], (rows[2:4, 1:] != rows[2:4, :-1]).any(0)))
        group = np.cumsum(new_key) - 1
        several = (np.bincount(group, new_path)[group] > 1) | (rows[5] > 0)
        kind = np.where(new_path, np.where(edge, 2, np.where(several, 1, 3)), np.where(new_place, 0, 3))
        return pa.record_batch([*rows[:, kind < 3], kind[kind < 3]], names=["key", "path", "doc", "at", "length", "loops", "kind"])

    held, seen = np.zeros((6, 0), np.int64), False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.concatenate([held, np.stack([x.to_numpy() for x in batch.columns])], 1)
        if not seen:
            end = int(np.searchsorted(rows[0], rows[0, 0], "right"))
            if end == rows.shape[1]:  # the partition's first key still goes on: keep a row of each path
                done = settle(rows, True)
                again = np.asarray(done.column("kind")) == 0
                yield done.filter(pa.array(again))
                held = np.stack([x.to_numpy() for x in done.filter(pa.array(~again)).columns[:6]])
                continue
            yield settle(rows[:, :end], True)
            rows, seen = rows[:, end:], True
        start = int(np.searchsorted(rows[0], rows[0, -1]))
        if start:
            yield settle(rows[:, :start], False)
        done = settle(rows[:, start:], True)  # the last key: later paths of it may follow
        again = np.asarray(done.column("kind")) == 0
        yield done.filter(pa.array(again))
        held = np.stack([x.to_numpy() for x in done.filter(pa.array(~again)).columns[:6]])
    if held.shape[1]:
        yield settle(held, True)


def _repeated(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Rows that repeat an earlier path (``kind`` 0), and first ones whose windows must be compared (1)."""
    order = ["key", "path", "doc", "at"]
    found = scratch.save(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                         .mapInArrow(_repeats, f"{PLACES}, kind long"))
    edge = (found.where("kind = 2")
            .withColumn("again", F.row_number().over(Window.partitionBy("key", "path").orderBy("doc", "at")) > 1))
    several = (edge.groupBy("key").agg(F.min("path").alias("low"), F.max("path").alias("high"))
               .where("low < high").select("key", F.lit(1).alias("several")))
    edge = edge.join(several, "key", "left").select(
        *rows.columns, F.when(F.col("again"), 0).when((F.col("several") == 1) | (F.col("loops") > 0), 1).cast("long").alias("kind"))
    return found.where("kind < 2").union(edge.where("kind is not null"))


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of the paths listed beside each text."""
    for batch in batches:
        docs, tags, paths = batch.column("doc").to_numpy(), batch.column("tag").to_numpy(), batch.column("paths")
        for run in word_runs(batch.column("text")):
            for i in range(len(run.bounds) - 1):
                edges = windows(run.hashes[run.bounds[i]:run.bounds[i + 1]], WINDOW)
                first, length = paths[run.first + i].values.flatten()
                length = length.to_numpy()
                place = np.repeat(first.to_numpy() - np.cumsum(length) + length, length) + np.arange(length.sum())
                keys = edges[place].view(np.int64)
                yield pa.record_batch({
                    "key": keys, "path": keys, "doc": np.repeat(docs[run.first + i], len(keys)),
                    "at": place << TAG_BITS | tags[run.first + i], "length": np.ones(len(keys), np.int64),
                    "loops": np.zeros(len(keys), np.int64)})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the words that its listed windows cover, and the numbers of words."""
    for batch in batches:
        texts, spans = batch.column("_text"), batch.column("_paths")
        words, removed, kept = [], [], []
        for run in word_runs(texts):
            for i, (a, b) in enumerate(zip(run.bounds[:-1], run.bounds[1:])):
                words.append(int(b - a))
                listed = spans[run.first + i]
                if not listed.is_valid:
                    removed.append(0)
                    kept.append(texts[run.first + i].as_py())
                    continue
                first, length = (x.to_numpy() for x in listed.values.flatten())
                cover = np.bincount(first, minlength=b - a + 1) - np.bincount(first + length + WINDOW - 1, minlength=b - a + 1)
                gone = np.cumsum(cover)[:b - a] > 0
                starts = run.starts[a:b][~gone]
                # A kept word keeps the white space behind it.
                ends = np.append(run.starts[a + 1:b], run.ends[b - 1])[~gone]
                joins = np.flatnonzero(np.concatenate(([True], starts[1:] != ends[:-1])))
                removed.append(int(gone.sum()))
                kept.append(b"".join(run.data[x:y].tobytes() for x, y in zip(starts[joins], np.append(ends[joins[1:] - 1], ends[-1:]))
                                     ).rstrip(b" \t\n\v\f\r").decode() if len(starts) else "")
        rest = {name: batch.column(name) for name in batch.schema.names if name not in ("_text", "_paths")}
        yield pa.record_batch({**rest, "_kept": pa.array(kept, pa.string()), "_words": pa.array(words, pa.int64()),
                               "_removed": pa.array(removed, pa.int64())})


def _with_paths(texts: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Texts with the places of their listed paths, as an array."""
    places = (rows.groupBy("doc", F.col("at").bitwiseAND(F.lit(2**TAG_BITS - 1)).alias("tag"))
              .agg(F.collect_list(F.struct(F.shiftright("at", TAG_BITS).alias("first"), "length")).alias("paths")))
    return texts.join(places, ["doc", "tag"], how)


def drop_repeated_spans(docs: DataFrame) -> DataFrame:
    """Documents without the words of 20-word sequences that occur earlier in ``docs``.

    Earlier means in a document with a smaller ``doc_id`` or further ahead in
    the same one; windows are judged on the input.  Returns the input columns
    with ``text`` shortened, plus ``n_words`` and ``n_removed``, which replace
    input columns of these names.  A text that loses nothing stays as it is,
    white space included; null stays null.  A null ``doc_id`` comes before all
    others.  Rows with equal ``doc_id`` and text are one document.
    """
    scratch = Scratch(docs.sparkSession, "repeated-spans")
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    # Documents without an id get numbers of their own, below all usual ids.
    doc = F.coalesce("doc_id", F.lit(-2**63) + F.shiftrightunsigned(key, 2))
    tag = key.bitwiseAND(F.lit(2**TAG_BITS - 1))
    texts = docs.select(doc.alias("doc"), tag.alias("tag"), "text")
    paths = _repeated(texts.mapInArrow(_paths, PLACES), scratch)
    branching = _with_paths(texts, paths.where("kind = 1"), "inner")
    edges = _repeated(branching.mapInArrow(_expand, PLACES), scratch)
    gone = paths.where("kind = 0").union(edges.where("kind = 0"))
    rest = [name for name in docs.columns if name not in ("text", "n_words", "n_removed")]
    renamed = docs.select(doc.alias("doc"), tag.alias("tag"), F.col("text").alias("_text"),
                          *[F.col(f"`{name}`").alias(f"c{i}") for i, name in enumerate(rest)])
    joined = _with_paths(renamed, gone, "left").select(*[f"c{i}" for i in range(len(rest))], "_text", F.col("paths").alias("_paths"))
    schema = ", ".join([f"c{i} {docs.schema[name].dataType.simpleString()}" for i, name in enumerate(rest)])
    cut = joined.mapInArrow(_cut, f"{schema}, _kept string, _words long, _removed long")
    named = {name: F.col(f"c{i}") for i, name in enumerate(rest)} | {"text": F.col("_kept")}
    return cut.select(*[named[name].alias(name) for name in docs.columns if name in named],
                      F.col("_words").alias("n_words"), F.col("_removed").alias("n_removed"))


ship_by_value(__name__)
