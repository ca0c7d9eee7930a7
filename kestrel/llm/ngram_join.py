"""Similarity join of documents on their sets of word shingles.

Two documents link when the Jaccard similarity of their sets is 0.8 or more;
the result is exact.  The method is a grouped prefix join:

1. Count the tokens (shingle hashes) in the lower part of the hash range.
   Tokens in many documents are *common*.  Put all tokens in one global order:
   counted and rare first, then uncounted, then common.
2. A document's prefix is its first fifth in that order, plus a few.  Documents
   with the same prefix and size form one group.  Linked documents must share
   several prefix tokens, so only groups that do become candidate pairs.  Short
   documents need to share one token only, as many unrelated ones do by chance;
   their groups are formed by an outline of the set, which also bounds how much
   two sets have in common.
3. Candidate pairs join groups into families.  Members of a family are expanded,
   one per distinct set, and compared by the sizes of their intersections.

A rare token has at most ``RARE`` documents (more only if there would otherwise
be over ``MOST_COMMON`` common ones), so pairs grow with the input.  Documents
made of common tokens only link up to the first group of each such token, not to
each other; their families are compared in blocks that spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.repeated_rows import other_columns
from kestrel.llm.scratch import Scratch
from kestrel.llm.sorted_groups import sorted_groups
from kestrel.llm.words import mix, shingle_sets
from kestrel.shipping import ship_by_value

SHINGLE_WORDS = 5
COUNTED = np.uint64(int(0.4 * 2**64))
RARE = 64
MOST_COMMON = 1 << 20  # 8 MB of hashes: what is sent to every task
SIZE_BITS = 26
OUTLINE_BITS = 63 - SIZE_BITS
OUTLINED = range(9, 80)  # smaller sets link to equal ones only, larger ones share two tokens or more
BLOCK_SHINGLES = 200_000
BLOCK_SETS = 1500
SLICE = 4096


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [found[:np.searchsorted(found, COUNTED)] for found in shingle_sets(batch.column(0), SHINGLE_WORDS)]
        tokens, counts = np.unique(np.concatenate(sets), return_counts=True)
        yield pa.record_batch({"token": tokens.view(np.int64), "docs": counts})


def _prefix(found: np.ndarray, common: np.ndarray, extra: int) -> tuple[np.ndarray, np.ndarray]:
    """The first tokens of a set in the global order: counted rare ones, and others."""
    size = len(found)
    length = size - -(-4 * size // 5) + extra
    counted = found[:np.searchsorted(found, COUNTED)]
    if len(common) and len(counted):
        at = np.minimum(np.searchsorted(common, counted), len(common) - 1)
        often = common[at] == counted
        rare, often = counted[~often][:length], counted[often]
    else:
        rare, often = counted[:length], counted[:0]
    rest = np.concatenate([found[len(counted):], often])[:length - len(rare)] if len(rare) < length else found[:0]
    return rare, rest


def _outlined(sizes: np.ndarray) -> np.ndarray:
    return (sizes >= OUTLINED.start) & (sizes < OUTLINED.stop)


def _outline(found: np.ndarray) -> int:
    """A bit per bucket of tokens: whether it holds an odd number of them.

    Every bit in which two outlines differ stands for a token that only one set has.
    """
    odd = np.bincount((found % np.uint64(OUTLINE_BITS)).astype(np.int64), minlength=OUTLINE_BITS) & 1
    return int(odd @ (1 << np.arange(OUTLINE_BITS)))


def _describe(common: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, groups, outlines, rare, rest = [], [], [], [], [], []
            for found in shingle_sets(batch.column("text"), SHINGLE_WORDS):
                first, other = _prefix(found, common, 1 + len(found) // 40)
                sizes.append(len(found))
                sets.append(mix(found ^ np.uint64(0x5BF0)).sum(dtype=np.uint64))
                groups.append(mix(np.concatenate([first, other])).sum(dtype=np.uint64))
                outlines.append(_outline(found) if len(found) in OUTLINED else 0)
                rare.append(first)
                rest.append(other)
            size = np.array(sizes, np.uint64)
            sets = mix(np.array(sets, np.uint64) + size)
            groups = np.where(_outlined(size), np.array(outlines, np.uint64), mix(np.array(groups, np.uint64) + size) >> np.uint64(SIZE_BITS + 1))
            groups = groups << np.uint64(SIZE_BITS) | np.minimum(size, np.uint64(2**SIZE_BITS - 1))
            lists = [pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum([len(x) for x in tokens])]).astype(np.int32),
                                              np.concatenate(tokens).view(np.int64)) for tokens in (rare, rest)]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"), "n_shingles": pa.array(sizes, pa.int64()),
                "set_id": pa.array(sets.view(np.int64), mask=size == 0),
                "group": groups.view(np.int64), "rare": lists[0], "rest": lists[1]})
    return run


def _pairs(tokens: np.ndarray, groups: np.ndarray) -> pa.RecordBatch:
    """Pairs of groups of fitting sizes that share a token, with the number of tokens shared."""
    fresh = np.concatenate(([True], (tokens[1:] != tokens[:-1]) | (groups[1:] != groups[:-1])))
    tokens, groups = tokens[fresh], groups[fresh]
    sizes, found, step = groups & (2**SIZE_BITS - 1), [], 0
    at = np.arange(len(tokens))
    while len(at):
        step += 1
        at = at[at + step < len(tokens)]
        at = at[tokens[at] == tokens[at + step]]
        a, b = sizes[at], sizes[at + step]
        fits = 5 * np.minimum(a, b) >= 4 * np.maximum(a, b)
        one, other, both = groups[at[fits]], groups[at[fits] + step], (a + b)[fits]
        short = np.flatnonzero(_outlined(a[fits]) & _outlined(b[fits]))
        # Of the tokens of linked sets, a ninth at most is in one set only.
        apart = np.bitwise_count((one[short] ^ other[short]) >> SIZE_BITS)
        strange = short[9 * apart.astype(np.int64) > both[short]]
        found.append(np.delete(np.stack([one, other], 1), strange, 0))
    pairs = np.concatenate([*found, np.zeros((0, 2), np.int64)])
    order = np.lexsort((pairs[:, 1], pairs[:, 0]))
    pairs = pairs[order]
    first = np.flatnonzero(np.concatenate(([True], (pairs[1:] != pairs[:-1]).any(1)))[:len(pairs)])
    return pa.record_batch({"a": pairs[first, 0], "b": pairs[first, 1],
                            "shared": np.diff(np.append(first, len(pairs)))})


def _candidate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs from rows sorted by token and group; a token's rows may span batches."""
    held = np.zeros((2, 0), np.int64)
    for batch in batches:
        rows = np.concatenate([held, [batch.column(0).to_numpy(), batch.column(1).to_numpy()]], 1)
        end = np.searchsorted(rows[0], rows[0, -1]) if rows.shape[1] else 0
        held = rows[:, end:]
        if end:
            yield _pairs(rows[0, :end], rows[1, :end])
    if held.shape[1]:
        yield _pairs(*held)


def linked_labels(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the position of the first set that it reaches by links."""
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    tokens, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.cumsum(counts > 1) - 1
    shared = (counts > 1)[column]
    owner, column = owner[shared], place[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    for low in range(0, int((counts > 1).sum()), SLICE):
        a, b = np.searchsorted(column, [low, low + SLICE])
        part = np.zeros((len(sets), SLICE if len(sets) > 32 else int(column[b - 1]) - low + 1), np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        common += part @ part.T
    links = 9 * common >= 4 * (sizes[:, None] + sizes)
    np.fill_diagonal(links, True)
    labels = np.arange(len(sets))
    while True:
        least = np.where(links, labels, len(sets)).min(1)
        if (least == labels).all():
            return labels
        labels = least


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in sorted_groups(batches, ["family", "i", "j"]):
        ids = group.column("set_id").to_numpy()
        ids, first = np.unique(ids, return_index=True)
        texts = group.column("text").take(first).combine_chunks()
        labels = linked_labels(list(shingle_sets(texts, SHINGLE_WORDS)))
        linked = labels != np.arange(len(ids))
        yield pa.record_batch({"a": ids[linked], "b": ids[labels[linked]]})


def _common_tokens(texts: DataFrame, scratch: Scratch) -> np.ndarray:
    """Sorted hashes of the counted tokens in over ``RARE`` documents: ``MOST_COMMON`` at most."""
    counts = texts.select("text").mapInArrow(_count_tokens, "token long, docs long").groupBy("token").agg(F.sum("docs").alias("docs"))
    often = scratch.save(counts.where(F.col("docs") > RARE))
    limit = (often.agg(F.sum("docs")).first()[0] or 0) // MOST_COMMON
    found = often.where(F.col("docs") > limit).select("token").toArrow().column(0).to_numpy()
    scratch.drop(often)
    return np.sort(found.view(np.uint64))


def ngram_classes(docs: DataFrame) -> DataFrame:
    """Classes of near-equal documents by 5-word shingles and Jaccard similarity 0.8.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns a row per
    input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` reachable by links), ``text_key`` (a hash of the text) and
    ``kept`` (true for the class's first document).  A text that is null or has
    no words has no shingles and is a class of its own.  Repeated rows link like
    copies.  A null ``doc_id`` never names a class unless all its ids are null.
    """
    scratch = Scratch(docs.sparkSession, "ngram-join")
    texts = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    common = _common_tokens(texts, scratch)
    described = scratch.save(texts.mapInArrow(
        _describe(common), "doc_id long, text_key long, n_shingles long, set_id long, group long, rare array<long>, rest array<long>"))

    rare = described.select(F.explode("rare").alias("token"), "group")
    size = lambda group: F.col(group).bitwiseAND(F.lit(2**SIZE_BITS - 1))
    pairs = (rare.repartition("token").sortWithinPartitions("token", "group")
             .mapInArrow(_candidate_pairs, "a long, b long, shared long")
             .groupBy("a", "b").agg(F.sum("shared").alias("shared"))
             .where(F.col("shared") >= 1 + F.floor(F.least(size("a"), size("b")) / 40)))
    rest = described.select(F.explode("rest").alias("token"), "group").distinct()
    least = rest.groupBy("token").agg(F.min("group").alias("b"), F.max("group").alias("last")).where("b < last")
    stars = rest.join(least, "token").select(F.col("group").alias("a"), "b").where("a != b")
    pairs = scratch.save(pairs.select("a", "b").union(stars.distinct()))

    families = connected_components(pairs, scratch).select(F.col("node").alias("group"), "root")
    sets = (described.where("set_id is not null").groupBy("group", "set_id")
            .agg(F.min(F.struct("doc_id", "text_key")).alias("row"), F.first("n_shingles").alias("n"))
            .join(families, "group", "left").select(F.coalesce("root", "group").alias("family"), "set_id", "row", "n"))
    sets = scratch.save(sets)
    blocks = (sets.groupBy("family").agg(F.count("*").alias("sets"), F.ceil(F.greatest(
        F.sum("n") / BLOCK_SHINGLES, F.count("*") / BLOCK_SETS)).cast("int").alias("blocks"))
              .where("sets > 1").select("family", "blocks"))
    wanted = sets.join(blocks, "family").select(
        F.col("row.doc_id").alias("id"), F.col("row.text_key").alias("key"), "family", "set_id", "blocks")
    block = F.pmod("set_id", "blocks").cast("int")
    ends = lambda other: F.struct(F.least(block, other).alias("i"), F.greatest(block, other).alias("j"))
    every = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), ends)
    placed = (texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
              .select("family", "set_id", "text", F.explode(F.when(F.col("blocks") == 1, every).otherwise(
                  F.filter(every, lambda x: x["i"] != x["j"]))).alias("at"))
              .select("family", "at.i", "at.j", "set_id", "text"))
    links = scratch.save(placed.repartition("family", "i", "j").sortWithinPartitions("family", "i", "j")
                         .mapInArrow(_verify, "a long, b long"))

    roots = connected_components(links, scratch).select(F.col("node").alias("set_id"), "root")
    rows = (described.select("doc_id", "n_shingles", "text_key", "set_id").join(roots, "set_id", "left")
            .withColumn("root", F.coalesce("root", "set_id")))
    firsts = rows.groupBy("root").agg(F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_key"))).alias("first"),
                                      F.min("text_key").alias("any_key"))
    first = F.coalesce("first", F.struct(F.lit(None).cast("long").alias("doc_id"), F.col("any_key").alias("text_key")))
    same = F.col("doc_id").eqNullSafe(first["doc_id"]) & (F.col("text_key") == first["text_key"])
    return rows.join(firsts, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(first["doc_id"]).alias("component_id"),
        "text_key", (F.col("root").isNull() | same).alias("kept"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each class one document stays, unchanged.

    Documents without words all stay; of fully repeated ``doc_id`` and ``text``
    one row stays.
    """
    kept = ngram_classes(docs).where("kept").select(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).distinct()
    names, numbered = docs.columns, docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    column = lambda name: F.col(f"c{names.index(name)}")
    same = column("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64(F.coalesce(column("text"), F.lit(""))) == F.col("key"))
    row = F.row_number().over(Window.partitionBy("key", "id").orderBy(other_columns(numbered, names)))
    return numbered.join(kept, same).withColumn("row", row).where("row = 1").select(numbered.columns).toDF(*names)


ship_by_value(__name__)
