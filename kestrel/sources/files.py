"""Readers and writers for raw text files, for data that arrives as files
rather than parquet tables.

Each reader returns the same columns the table-based jobs use, so the jobs
run unchanged on either.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kestrel.session import cut_lineage
from kestrel.sources.ratings import parse_rating_feed


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``path, line_no, line``: one row per line of every file, empty lines included.

    Line numbers are 1-based within each file.  A large file is read in blocks by
    many tasks: each numbers its own lines, and the counts of the blocks before it
    say where it begins.  The lines are stored once, so that blocks stay the same
    when executors come and go.
    """
    block = F.struct(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"))
    # Within a task the ids ascend line by line, so a line's place in its block is the distance to the block's first id.
    lines = cut_lineage(spark.read.text(path).select(block.alias("block"), F.col("value").alias("line"), F.monotonically_increasing_id().alias("id")))
    blocks = lines.groupBy("block").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("block.path").orderBy("block.start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("block", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return lines.join(offsets, "block").select(
        F.col("block.path").alias("path"), (F.col("id") - F.col("first") + F.col("offset") + 1).alias("line_no"), "line")


def read_ratings_text(spark: SparkSession, path: str, sep: str = "::") -> tuple[DataFrame, DataFrame]:
    """Ratings from ``user<sep>item<sep>rating[<sep>ts[<sep>title]]`` lines.

    Returns typed ``user_id, item_id, rating, ts`` rows and the lines that do
    not parse (with a reason); ``ts`` is null when the line has none.
    """
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    parts = F.split(F.col("line"), re.escape(sep), -1)
    typed = lines.select(
        "line",
        F.get(parts, 0).try_cast("bigint").alias("user_id"),
        F.get(parts, 1).try_cast("bigint").alias("item_id"),
        F.get(parts, 2).try_cast("double").alias("rating"),
        F.get(parts, 3).try_cast("bigint").alias("ts"),
        F.size(parts).alias("_n"))
    bad = (F.col("_n") < 3) | F.col("user_id").isNull() | F.col("item_id").isNull() | F.col("rating").isNull() \
        | ((F.col("_n") >= 4) & F.col("ts").isNull() & (F.get(parts, 3) != ""))
    good = typed.where(~bad).select("user_id", "item_id", "rating", "ts")
    quarantine = typed.where(bad).select("line", F.lit("malformed rating line").alias("reason"))
    return good, quarantine


def read_items_text(spark: SparkSession, path: str, sep: str = "::") -> DataFrame:
    """``item_id, title`` from the first two fields of ``item<sep>title[<sep>...]``
    lines; a title may itself hold single colons."""
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    item = F.substring_index("line", sep, 1)
    rest = F.expr(f"substring(line, length(substring_index(line, '{sep}', 1)) + {len(sep) + 1})")
    title = F.substring_index(rest, sep, 1)
    return (lines.select(item.try_cast("bigint").alias("item_id"), title.alias("title"))
            .where(F.col("item_id").isNotNull()))


_JSON_RATING = StructType([StructField(name, StringType()) for name in
                           ("UserId", "MovieId", "Rating", "TimeStamp", "MovieTitle")])


def read_json_ratings(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Ratings from JSON arrays of objects with ``UserId, MovieId, Rating``
    (and optionally ``TimeStamp, MovieTitle``); every field is read as a
    string and validated as an app submission."""
    raw = spark.read.schema(_JSON_RATING).option("multiLine", "true").json(path)
    feed = raw.select(F.monotonically_increasing_id().alias("submission_id"),
                      F.col("UserId").alias("user_id"), F.col("MovieId").alias("movie_id"),
                      F.col("Rating").alias("rating"), F.col("TimeStamp").alias("time_stamp"),
                      F.col("MovieTitle").alias("movie_title"))
    return parse_rating_feed(feed)


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files landing in ``folder`` as a stream of ``path, line``."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))


def stream_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a TCP server as a stream of ``line``
    (for testing and demos; it offers no replay after a failure)."""
    return (spark.readStream.format("socket").option("host", host).option("port", str(port)).load()
            .select(F.col("value").alias("line")))


def write_vectors_text(df: DataFrame, path: str, label: str | None = "label",
                       features: str = "features") -> None:
    """Store vectors as text lines: ``v1 v2 ...`` or ``label,v1 v2 ...``."""
    values = F.array_join(F.transform(F.col(features), lambda v: v.cast("string")), " ")
    line = values if label is None else F.concat(F.col(label).cast("string"), F.lit(","), values)
    df.select(line.alias("value")).write.mode("overwrite").text(path)
