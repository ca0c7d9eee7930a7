"""Word vectors from the company that words keep.

Words at most ``WINDOW`` places apart in a text are neighbours.  All neighbours are
counted; a table of words by words then says how much more often two are neighbours
than chance would have it, and the main eigenvectors of that table are the
words' vectors.  Only the counting grows with the texts, the rest with the number
of distinct words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import cut_lineage
from kestrel.shipping import ship_by_value

ship_by_value(__name__)

WINDOW = 5
HELD = 2_000_000  # pairs that a task holds before it counts them: 16 MB
PASSES = 5  # over the table of words by words
SPARE = 20  # directions followed beyond those returned


def _pair_counter(vocabulary):
    """Counts neighbours among the words of ``vocabulary``; others are left out of the texts."""
    def table(held: list[np.ndarray]) -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.record_batch({"pair": pairs, "n": n})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held = vocabulary.value, []
        for batch in batches:
            words = batch.column(0)
            ids, text = pc.index_in(words.flatten(), known), pc.list_parent_indices(words)
            text = text.filter(ids.is_valid()).to_numpy()
            ids = ids.drop_null().to_numpy().astype(np.int64)
            for apart in range(1, WINDOW + 1):
                same = text[apart:] == text[:-apart]
                left, right = ids[:-apart][same], ids[apart:][same]
                held.append(np.minimum(left, right) * len(known) + np.maximum(left, right))
                if sum(map(len, held)) >= HELD:
                    yield table(held)
                    held = []
        if held:
            yield table(held)
    return count


def neighbour_counts(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """``a, b, n``: how often the words numbered ``a`` and ``b`` are neighbours in ``texts``, for both orders."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)
    pairs = texts.mapInArrow(_pair_counter(shared), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    low, high = F.expr(f"int(pair div {len(vocabulary)})"), F.expr(f"int(pair % {len(vocabulary)})")
    both = F.explode(F.array(F.struct(low.alias("a"), high.alias("b")), F.struct(high.alias("a"), low.alias("b"))))
    return pairs.select(both.alias("_p"), "n").groupBy("_p.a", "_p.b").agg(F.sum("n").alias("n"))


def _times(table: DataFrame, matrix: np.ndarray) -> np.ndarray:
    """The product of a symmetric ``table`` (``a, b, more``, sorted by ``a`` in each partition) and a matrix."""
    shared = table.sparkSession.sparkContext.broadcast(matrix.astype(np.float32))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, more = (column.to_numpy() for column in batch.columns)
            first = np.flatnonzero(np.r_[True, a[1:] != a[:-1]])
            sums = np.add.reduceat(more.astype(np.float32)[:, None] * shared.value[b], first)
            offsets = np.arange(len(first) + 1, dtype=np.int32) * sums.shape[1]
            yield pa.record_batch({"a": a[first], "sums": pa.ListArray.from_arrays(offsets, sums.ravel())})

    # A word's row may end in the next batch: its parts are added up, one row per word is left.
    found = table.mapInArrow(multiply, "a int, sums array<float>").toArrow()
    product = np.zeros_like(matrix)
    np.add.at(product, found["a"].to_numpy(), found["sums"].combine_chunks().flatten().to_numpy().reshape(-1, matrix.shape[1]))
    shared.destroy()
    return product


def main_directions(table: DataFrame, n: int, size: int, seed: int) -> np.ndarray:
    """The ``size`` main eigenvectors of an ``n`` by ``n`` table, each times the root of its weight.

    A few random directions are multiplied by the table again and again, which turns
    them towards the main ones.
    """
    matrix = np.random.default_rng(seed).standard_normal((n, min(n, size + SPARE)))
    for _ in range(PASSES):
        basis = np.linalg.qr(matrix)[0]
        matrix = _times(table, basis)
    weights, turn = np.linalg.eigh(basis.T @ matrix)
    main = np.argsort(-np.abs(weights))[:size]
    return basis @ turn[:, main] * np.sqrt(np.abs(weights[main]))


def learn_word_vectors(texts: DataFrame, min_count: int, size: int, seed: int) -> DataFrame:
    """``word, vector`` of every word that occurs ``min_count`` times in ``texts`` (``words array<string>``).

    The driver holds the distinct words and their vectors.  Words that meet no other
    more often than by chance get a short random vector.
    """
    words = (texts.select(F.explode("words").alias("word")).groupBy("word").count()
             .where(F.col("count") >= min_count).select("word").orderBy("word").toArrow()["word"].combine_chunks())
    vectors = (np.random.default_rng(seed).random((len(words), size)) - 0.5) / size
    if len(words):
        counts = cut_lineage(neighbour_counts(texts, words))
        sums = counts.groupBy("a").agg(F.sum("n").alias("n_a"))
        ratio = F.col("n") / F.col("n_a") * F.col("total") / F.col("n_b")
        table = (counts.join(sums, "a").join(sums.toDF("b", "n_b"), "b").crossJoin(F.broadcast(sums.agg(F.sum("n_a").alias("total"))))
                 .where(ratio > 1).select("a", "b", F.log(ratio).alias("more")))
        spread = texts.sparkSession.sparkContext.defaultParallelism
        table = cut_lineage(table.repartition(spread, "a").sortWithinPartitions("a", "b"))
        learned = main_directions(table, len(words), size, seed)
        met = np.abs(learned).max(axis=1) > 1e-9
        vectors[met] = 0
        vectors[met, :learned.shape[1]] = learned[met]
    lists = pa.ListArray.from_arrays(np.arange(len(words) + 1, dtype=np.int32) * size, vectors.ravel())
    return texts.sparkSession.createDataFrame(pa.table({"word": words, "vector": lists}))
