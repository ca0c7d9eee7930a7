"""Near-equal embeddings by cross-polytope hashing.

A vector is turned by random signs and fast Hadamard transforms, three times
over, and hashed to the axis direction it then lies closest to.  Two such hashes
name a bucket; in each of ``TABLES`` tables a vector enters the ``PROBES``
buckets it fits best.  Vectors that share a bucket are compared exactly.  Two
vectors with a cosine of 0.9 meet with a probability of over 0.999.

Equal vectors are compared once, and buckets of any size in blocks that spread
over tasks.  A pair counts only in the first bucket that its vectors share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from kestrel.llm.components import connected_components
from kestrel.llm.scratch import Scratch
from kestrel.llm.sorted_groups import whole_groups
from kestrel.llm.words import mix
from kestrel.shipping import ship_by_value

LEAST_COSINE = 0.9
TABLES, PROBES, TURNS = 10, 4, 3
BLOCK = 1024
SMALL = 48      # groups of up to this many vectors are compared pair by pair, many at once
CHUNK = 1 << 14  # pairs looked at in one step


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Flip signs and apply the fast Hadamard transform, once per row of ``signs``."""
    count, width = vectors.shape
    for flip in signs:
        vectors = vectors * flip
        half = 1
        while half < width:
            pairs = vectors.reshape(count, -1, 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(count, width)
            half *= 2
        vectors /= np.sqrt(width)
    return vectors


def closest_axes(vectors: np.ndarray) -> np.ndarray:
    """The best and second-best direction of both hashes in every table: (rows, tables, hashes, probes)."""
    count, length = vectors.shape
    width = _padded(length)
    unit = np.zeros((count, width), np.float32)
    unit[:, :length] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    random, axes = np.random.Generator(np.random.PCG64(width)), np.empty((count, TABLES, 2, 2), np.int32)
    for table in range(TABLES):
        for half in range(2):
            turned = rotate(unit, random.choice(np.array([-1, 1], np.float32), (TURNS, width)))
            size = np.abs(turned)
            top = np.argpartition(-size, 1, axis=1)[:, :2]
            top = np.take_along_axis(top, np.argsort(-np.take_along_axis(size, top, 1), axis=1), 1)
            axes[:, table, half] = 2 * top + (np.take_along_axis(turned, top, 1) > 0)
    return axes


def _padded(length: int) -> int:
    return max(2, 1 << (length - 1).bit_length())


def _axis_type(length: int) -> type:
    return np.uint16 if _padded(length) < 1 << 15 else np.uint32


def bucket_ids(axes: np.ndarray, length: int) -> np.ndarray:
    """``TABLES * PROBES`` bucket ids per row, for vectors of one length: each direction of one hash with each of the other."""
    pairs = axes[:, :, 0, :, None].astype(np.int64) * 2 * _padded(length) + axes[:, :, 1, None, :]
    numbered = pairs * TABLES + np.arange(TABLES)[:, None, None]
    return mix(numbered.astype(np.uint64) + np.uint64(length << 48)).view(np.int64).reshape(len(axes), -1)


def _bytes(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    rows = np.ascontiguousarray(rows)
    ends = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows[:1].nbytes)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows)])


def _matrix(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """The rows of a matrix from binary values of one length."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def _hash(dtype: type) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            sizes = lists.value_lengths().to_numpy()
            values, ends = lists.flatten().to_numpy().astype(np.float64), np.cumsum(sizes)
            for length in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == length)
                vectors = values[(ends[rows] - length)[:, None] + np.arange(length)]
                axes = closest_axes(vectors)
                yield pa.record_batch({
                    "node": batch.column("node").take(pa.array(rows)), "copies": batch.column("copies").take(pa.array(rows)),
                    "buckets": pa.array(list(bucket_ids(axes, length)), pa.list_(pa.int64())),
                    "axes": _bytes(axes.reshape(len(rows), -1).astype(_axis_type(length))), "vector": _bytes(vectors.astype(dtype))})
    return run


def _small_groups(node, copies, block, bucket, cross, ends, axes, vectors) -> pa.RecordBatch:
    """Links within many small groups at once: two rows a link."""
    a, b, rows = [], [], np.arange(len(node))
    for step in range(1, SMALL):
        rows = rows[rows + step < ends[rows]]
        a.append(rows)
        b.append(rows + step)
    a, b = np.concatenate(a), np.concatenate(b)
    use = ~cross[a] | (block[a] != block[b])
    a, b = a[use], b[use]
    sizes = np.sqrt((vectors * vectors).sum(1))
    near = np.concatenate([np.einsum("ij,ij->i", vectors[a[at:at + CHUNK]], vectors[b[at:at + CHUNK]]) for at in range(0, len(a), CHUNK)] or [[]])
    near = near / (sizes[a] * sizes[b]) >= LEAST_COSINE
    a, b = a[near], b[near]
    first = np.zeros(len(a), bool)
    for at in range(0, len(a), CHUNK):
        left, right = a[at:at + CHUNK], b[at:at + CHUNK]
        common = (axes[left][..., None] == axes[right][..., None, :]).any(-1)
        both = (common[:, :, 0, :, None] & common[:, :, 1, None, :]).reshape(len(left), -1)
        ids = bucket_ids(axes[left], vectors.shape[1])
        first[at:at + CHUNK] = np.where(both, ids, np.iinfo(np.int64).max).min(1) == bucket[left]
    a, b = a[first], b[first]
    return pa.record_batch({"node": np.concatenate([node[a], node[b]]), "links": np.concatenate([copies[b], copies[a]]),
                            "other": np.concatenate([node[a], node[a]])})


def _large_group(node, copies, block, bucket, cross, axes, vectors) -> pa.RecordBatch:
    """Links within one group by matrix products: counts, and edges that join the same classes."""
    sizes = np.sqrt((vectors * vectors).sum(1))
    links = (vectors @ vectors.T) / np.multiply.outer(sizes, sizes) >= LEAST_COSINE
    links &= node[:, None] != node
    if cross:
        links &= block[:, None] != block
    ids = bucket_ids(axes, vectors.shape[1])
    known, column, often = np.unique(ids, return_inverse=True, return_counts=True)
    before = (known < bucket) & (often > 1)
    column = column.reshape(ids.shape)
    row, at = np.nonzero(before[column])
    inside = np.zeros((len(node), int(before.sum())), np.float32)
    inside[row, (np.cumsum(before) - 1)[column[row, at]]] = 1
    counts = (links & (inside @ inside.T == 0)) @ copies
    labels = np.arange(len(node))
    while True:
        least = np.minimum(np.where(links, labels, len(node)).min(1), labels)
        if (least == labels).all():
            break
        labels = least
    some = (counts > 0) | (labels != np.arange(len(node)))
    return pa.record_batch({"node": node[some], "links": counts[some], "other": node[labels[some]]})


def _compare(dtype: type) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links within a bucket that no smaller bucket of both vectors has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["bucket", "i", "j"]):
            lengths = pc.binary_length(table.column("vector")).to_numpy()
            for length in np.unique(lengths):
                part = table.filter(pa.array(lengths == length))
                node, copies, block, bucket, i, j = (part.column(name).to_numpy() for name in ("node", "copies", "block", "bucket", "i", "j"))
                vectors = _matrix(part.column("vector"), dtype).astype(np.float64)
                axes = _matrix(part.column("axes"), _axis_type(vectors.shape[1])).reshape(len(node), TABLES, 2, 2)
                starts = np.flatnonzero(np.concatenate(([True], (bucket[1:] != bucket[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1]))))
                sizes = np.diff(np.append(starts, len(node)))
                small = np.repeat(sizes <= SMALL, sizes)
                ends = np.repeat(np.cumsum(np.where(sizes <= SMALL, sizes, 0)), sizes)
                yield _small_groups(*(x[small] for x in (node, copies, block, bucket, i != j, ends, axes, vectors)))
                for start, size in zip(starts[sizes > SMALL], sizes[sizes > SMALL]):
                    rows = slice(start, start + size)
                    yield _large_group(node[rows], copies[rows], block[rows], bucket[start], i[start] != j[start], axes[rows], vectors[rows])
    return run


def vector_classes(vectors: DataFrame) -> DataFrame:
    """Links and classes of embeddings with a cosine of 0.9 or more: a row per input row.

    Takes ``vec_id`` and ``embedding``; returns ``vec_id``, ``n_links`` (other
    rows linked directly), ``component_id`` (smallest ``vec_id`` reachable) and
    ``kept`` (whether that is the row's own).  A vector that is null, empty or
    zero, or holds a null or non-finite number, links with nothing.  Vectors of
    different lengths never link.
    """
    scratch = Scratch(vectors.sparkSession, "vector-links")
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    sound = ~F.exists("embedding", odd) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(F.coalesce(sound, F.lit(False)), F.xxhash64("embedding")).alias("node"), "embedding")
    distinct = rows.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    # Vectors travel in the precision in which they are stored.
    dtype = np.float32 if vectors.schema["embedding"].dataType == ArrayType(FloatType(), True) else np.float64
    hashed = scratch.save(distinct.mapInArrow(_hash(dtype), "node long, copies long, buckets array<long>, axes binary, vector binary"))
    entries = hashed.select("node", F.explode("buckets").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1").select(
        "bucket", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod("node", "blocks").cast("int")
    pair = lambda other: F.struct(F.least("block", other).alias("i"), F.greatest("block", other).alias("j"))
    placed = (hashed.withColumn("bucket", F.explode("buckets")).join(sizes, "bucket").withColumn("block", block)
              .withColumn("at", F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), pair)))
              .select("bucket", "at.i", "at.j", "block", "node", "copies", "axes", "vector"))
    found = scratch.save(placed.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")
                         .mapInArrow(_compare(dtype), "node long, links long, other long"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")), scratch)
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (rows.select("vec_id", "node").join(hashed.select("node", "copies"), "node", "left").join(links, "node", "left")
               .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    least = classes.where("root is not null").groupBy("root").agg(F.min("vec_id").alias("component_id"))
    linked = F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    first = F.when(F.col("root").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return classes.join(least, "root", "left").select(
        "vec_id", linked.cast("long").alias("n_links"), first.alias("component_id"), F.col("vec_id").eqNullSafe(first).alias("kept"))


ship_by_value(__name__)
