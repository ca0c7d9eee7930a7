"""Language identification by prediction by partial matching.

For each language a tree of byte contexts, up to three bytes long, counts what
follows.  A byte seen after the longest known context costs its share; an unseen
one costs an escape and is looked up after the next shorter context.  Once the
counts are frozen, every cost is known in advance, so a text's exact code length
in all languages is a sum of table rows.  The shortest code wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.scratch import Scratch
from kestrel.llm.words import text_bounds
from kestrel.shipping import ship_by_value

ORDER = 3
LEAST_SHARE = 2e-6   # rarer byte sequences count towards escapes only: 500,000 a language and length are kept at most
LEAST_CONTEXT = 2e-5  # the next shorter context stands for a rarer one: 50,000 a language and length are kept at most
RUN_BYTES = 1 << 19
UNKNOWN = "und"
# Letters of lower-case ASCII and all bytes of longer characters; anything else is a gap between words.
FOLDED = np.array([b if b > 127 or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32 for b in range(256)], np.uint8)


class Model(NamedTuple):
    languages: list[str]
    codes: np.ndarray   # byte -> small number; bytes never seen in training share one
    states: np.ndarray  # three codes -> longest known context
    costs: np.ndarray   # (context, next code) -> bits in each language


def _folded_runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First text, folded bytes, and text and position of each byte to code, for runs of texts.

    Gaps shrink to one space; three spaces stand before each text.
    """
    data, offsets = text_bounds(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + RUN_BYTES, "right")) - 1)
        part = FOLDED[data[offsets[first]:offsets[last]]]
        owner = np.repeat(np.arange(last - first), np.diff(offsets[first:last + 1]))
        keep = np.ones(len(part), bool)
        keep[1:] = (part[1:] != 32) | (part[:-1] != 32) | (owner[1:] != owner[:-1])
        part, owner = part[keep], owner[keep]
        at = np.arange(len(part)) + ORDER * (owner + 1)
        padded = np.full(len(part) + ORDER * (last - first), 32, np.uint8)
        padded[at] = part
        yield first, padded, owner, at
        first = last


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.column("lang").dictionary_encode()
        label = names.indices.to_numpy().astype(np.uint64)
        for first, data, owner, at in _folded_runs(batch.column("text")):
            if len(at):
                wide = data.astype(np.uint64)
                grams = label[first + owner] << np.uint64(32)
                for back in range(ORDER + 1):
                    grams |= wide[at - back] << np.uint64(8 * back)
                grams, counts = np.unique(grams, return_counts=True)
                yield pa.record_batch({"lang": names.dictionary.take(pa.array((grams >> np.uint64(32)).astype(np.int64))),
                                       "gram": (grams & np.uint64(2**32 - 1)).astype(np.int64), "n": counts})


def _statistics(labelled: DataFrame, least_share: float, least_context: float) -> tuple[pa.Table, pa.Table]:
    """What follows each context in each language, and how often and before how many bytes it stands.

    ``size`` is the context's length; ``gram`` ends with the byte that follows.
    All of ``labelled`` is counted before rare rows are left out.
    """
    scratch = Scratch(labelled.sparkSession, "languages")
    counts = (labelled.where("lang is not null").select("text", "lang").mapInArrow(_count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    ends = F.array(*[F.struct(F.lit(size).alias("size"), F.col("gram").bitwiseAND(F.lit(256**(size + 1) - 1)).alias("gram"))
                     for size in range(ORDER + 1)])
    grams = scratch.save(counts.select("lang", "n", F.explode(ends).alias("end"))
                         .groupBy("lang", "end.size", "end.gram").agg(F.sum("n").alias("n")))
    totals = grams.where("size = 0").groupBy("lang").agg(F.sum("n").alias("total"))
    contexts = scratch.save(grams.groupBy("lang", "size", F.shiftright("gram", 8).alias("context"))
                            .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds")))
    often = contexts.join(totals, "lang").where(F.col("n") >= F.col("total") * least_context).select("size", "context").distinct()
    tables = (grams.join(totals, "lang").where(F.col("n") >= F.col("total") * least_share).select("lang", "size", "gram", "n").toArrow(),
              contexts.join(often, ["size", "context"], "left_semi").select("lang", "size", "context", "n", "kinds").toArrow())
    scratch.drop(grams, contexts)
    return tables


def learn_languages(labelled: DataFrame, least_share: float = LEAST_SHARE, least_context: float = LEAST_CONTEXT) -> Model:
    """Count all of ``labelled(text, lang)`` and freeze the context trees.

    The driver gets the contexts above ``least_context`` of some language, and the
    byte sequences above ``least_share`` of theirs.  What follows a context too
    rarely to be kept adds its count to the context's escape, so all probabilities
    rest on all data.
    """
    followers, contexts = _statistics(labelled, least_share, least_context)
    languages = sorted(set(contexts["lang"].to_pylist()))
    number = {name: i for i, name in enumerate(languages)}
    label, label_of_context = (np.array([number[x] for x in table["lang"].to_pylist()], np.int64) for table in (followers, contexts))
    length, grams, n = (followers[name].to_numpy() for name in ("size", "gram", "n"))
    length_of_context, context, total, kinds = (contexts[name].to_numpy() for name in ("size", "context", "n", "kinds"))
    seen = np.unique(np.concatenate([grams[length >= back] >> 8 * back & 255 for back in range(ORDER + 1)]
                                    + [context[length_of_context > back] >> 8 * back & 255 for back in range(ORDER)]))
    codes = np.zeros(256, np.int64)
    codes[seen] = np.arange(1, len(seen) + 1)
    size = len(seen) + 1
    states, tables = np.zeros((size,) * ORDER, np.int32), []
    for order in range(ORDER + 1):
        here = length_of_context == order
        known, row = np.unique(context[here], return_inverse=True)
        often, different = np.zeros((2, len(known), 1, len(languages)))
        often[row, 0, label_of_context[here]], different[row, 0, label_of_context[here]] = total[here], kinds[here]
        here = np.flatnonzero(length == order)
        here = here[np.isin(grams[here] >> 8, known)]
        table = np.zeros((len(known), size, len(languages)))
        table[np.searchsorted(known, grams[here] >> 8), codes[grams[here] & 255], label[here]] = n[here]
        digits = [codes[known >> 8 * back & 255] for back in range(order - 1, -1, -1)]
        parent = np.concatenate(tables)[states[(0,) * (ORDER - order + 1) + tuple(digits[1:])]] if order else 1 / size
        whole = np.maximum(often + different, 1)
        escape = np.where(often > 0, (different + often - table.sum(1, keepdims=True)) / whole, 1.0)
        states[(slice(None),) * (ORDER - order) + tuple(digits)] = np.arange(len(known)) + sum(map(len, tables))
        tables.append(np.where(table > 0, table / whole, escape * parent))
    return Model(languages, codes, states.ravel(), -np.log2(np.concatenate(tables)).astype(np.float32).reshape(-1, len(languages)))


def code_lengths(model: Model, texts: pa.Array) -> np.ndarray:
    """Bits that each text takes in each language."""
    size = round(len(model.states) ** (1 / ORDER))
    bits = np.zeros((len(texts), len(model.languages)))
    for first, data, owner, at in _folded_runs(texts):
        if len(at):
            letters = model.codes[data]
            context = (letters[at - 3] * size + letters[at - 2]) * size + letters[at - 1]
            costs = model.costs[model.states[context].astype(np.int64) * size + letters[at]]
            starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            bits[first + owner[starts]] = np.add.reduceat(costs, starts, axis=0, dtype=np.float64)
    return bits


def _score(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = code_lengths(model, batch.column("text"))
            best = bits.argmin(1)
            score = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
            known = batch.column("letters").to_numpy(zero_copy_only=False)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
                "lang_pred": pa.array(np.where(known, np.array(model.languages, object)[best], UNKNOWN), pa.string()),
                "score": np.where(known, score, 0.0)})
    return run


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every text: a row per input row.

    Learns from ``text`` and ``lang`` of the documents that are not held out.
    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``, the language's
    share of probability between 0 and 1.  A text that is null or has no letters
    gives ``und`` and 0, and so does every text if no document has a language.
    """
    text = F.lower(F.coalesce("text", F.lit("")))
    rows = docs.select("doc_id", held_out().alias("held_out"), text.alias("text"), text.rlike(r"\p{L}").alias("letters"))
    labelled = docs.where(~held_out()).select(text.alias("text"), "lang")
    if labelled.where("lang is not null and text != ''").limit(1).count() == 0:
        return rows.select("doc_id", "held_out", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(_score(learn_languages(labelled)), "doc_id long, held_out boolean, lang_pred string, score double")


ship_by_value(__name__)
