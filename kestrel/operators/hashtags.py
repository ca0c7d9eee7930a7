"""Hashtags of posts: extraction, sliding-window counts, per-window ranks, top tags.

Sliding windows of ``size`` seconds advance by ``slide`` seconds, start at
multiples of ``slide`` since the epoch and are half-open ``[start, end)``.
Counting first aggregates each tag into ``slide``-second panes; only the
pane counts are then copied into the ``size/slide`` windows that cover them,
so a 60 s window with a 2 s slide multiplies pane rows, not post rows, by 30.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.text import hashtag_pieces, space_split

MICROS = 1_000_000
SPANS = (10, 30, 60)  # seconds that live rankings look back
LEADERS = 10


def extract_hashtags(posts: DataFrame, keep: Iterable[str] = ("post_id", "received_at", "created_at")) -> DataFrame:
    """One row per hashtag occurrence: the space-split pieces starting with '#'.

    ``pos`` is the piece's 0-based index in the split text.
    """
    pieces = posts.select(*keep, F.posexplode(space_split("text")).alias("pos", "tag"))
    return pieces.where(F.col("tag").startswith("#")).withColumn("pos", F.col("pos").cast("int"))


def first_deliveries(posts: DataFrame) -> DataFrame:
    """One row per post_id: the delivery with the earliest ``received_at``."""
    cols = [c for c in posts.columns if c != "post_id"]
    first = F.min_by(F.struct(*cols), F.col("received_at")).alias("_row")
    return posts.groupBy("post_id").agg(first).select("post_id", "_row.*")


def keyword_match(text: str | Column, keywords: Iterable[str]) -> Column:
    """Some space-split piece equals a keyword, both lower-cased."""
    words = sorted({k.lower() for k in keywords})
    if not words:
        raise ValueError("keywords must not be empty")
    wanted = F.array(*[F.lit(w) for w in words])
    pieces = space_split(text)
    return F.coalesce(F.exists(pieces, lambda p: F.array_contains(wanted, F.lower(p))), F.lit(False))


def pane_counts(tags: DataFrame, time_col: str, slide: int) -> DataFrame:
    """Tag occurrences per ``slide``-second pane: ``pane, tag, n``."""
    step = slide * MICROS
    pane = (F.floor(F.unix_micros(F.col(time_col)) / step) * step).cast("long")
    return tags.groupBy(pane.alias("pane"), "tag").agg(F.count(F.lit(1)).alias("n"))


def windows_from_panes(panes: DataFrame, size: int, slide: int) -> DataFrame:
    """``window_start, window_end, tag, n`` summed over the panes each window covers."""
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    copies = size // slide
    step = slide * MICROS
    starts = panes.select(
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(copies - 1)),
                              lambda i: F.col("pane") - i * step)).alias("_start"),
        "tag", "n")
    summed = starts.groupBy("_start", "tag").agg(F.sum("n").cast("long").alias("n")).where("n > 0")
    return summed.select(F.timestamp_micros("_start").alias("window_start"),
                         F.timestamp_micros(F.col("_start") + size * MICROS).alias("window_end"),
                         "tag", "n")


def rank_in_windows(counts: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` tags per window (n descending, tag ascending) and the window's tag count.

    The rank filter sits directly on a row_number window, so Spark limits
    each window to k rows before the shuffle; the distinct-tag count is a
    separate aggregate joined back on the window.
    """
    order = Window.partitionBy("window_start").orderBy(F.col("n").desc(), F.col("tag"))
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    n_tags = counts.groupBy("window_start").agg(F.count(F.lit(1)).cast("long").alias("n_tags"))
    return (top.join(n_tags, "window_start")
            .select("window_start", "window_end", F.col("rank").cast("int"), "tag", "n", "n_tags"))


def span_ends(pane: str, slide: int) -> Column:
    """The moments whose longest span covers a pane."""
    step = slide * MICROS
    return F.transform(F.sequence(F.lit(1), F.lit(max(SPANS) // slide)), lambda i: F.col(pane) + i * step)


def rank_spans(panes: DataFrame, moments: DataFrame, slide: int) -> DataFrame:
    """Leading tags of the spans before each of ``moments(end)``, side by side.

    A row per moment and tag that is among the first ten of at least one span
    ``[end - size, end)``: for every size its count ``n_<size>``, its rank
    ``rank_<size>`` (null beyond ten) and the number of distinct tags ``tags_<size>``.
    Ties go to the smaller tag.
    """
    found = panes.groupBy("pane", "tag").agg(F.sum("n").alias("n")).where("n != 0")
    ends = found.select("pane", "tag", "n", F.explode(span_ends("pane", slide)).alias("end")).join(moments, "end", "left_semi")
    inside = lambda size: F.when(F.col("end") - F.col("pane") <= size * MICROS, F.col("n")).otherwise(0)
    counts = ends.groupBy("end", "tag").agg(*[F.sum(inside(size)).alias(f"n_{size}") for size in SPANS])
    whole = Window.partitionBy("end")
    for size in SPANS:
        n = F.col(f"n_{size}")
        rank = F.row_number().over(whole.orderBy(n.desc(), "tag"))
        counts = counts.withColumn(f"rank_{size}", F.when((n > 0) & (rank <= LEADERS), rank))
        counts = counts.withColumn(f"tags_{size}", F.count(F.when(n > 0, 1)).over(whole))
    return (counts.where(F.coalesce(*[f"rank_{size}" for size in SPANS]).isNotNull())
            .withColumn("span_end", F.timestamp_micros("end")).drop("end"))


def top_tags(tags: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent tags: ``rank, tag, n`` (ties by tag, binary order)."""
    counts = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    best = counts.orderBy(F.col("n").desc(), F.col("tag")).limit(k)
    return best.select(F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("tag")))
                       .cast("int").alias("rank"), "tag", "n")


def tag_rows(posts: DataFrame) -> DataFrame:
    """Tags of posts with their times, for pane counting."""
    return posts.select("post_id", "created_at", "received_at",
                        F.explode(hashtag_pieces("text")).alias("tag"))
