"""Items liked by the same users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 512


def common_fans(likes: DataFrame, block: int = BLOCK) -> DataFrame:
    """Users who like both, for every pair ``item_id < similar_id`` with at least one.

    ``likes`` has distinct (user_id, item_id) rows.  A user's items are dealt into
    blocks of about ``block`` items, and each pair of blocks is a row of its own, so
    a user with very many likes is spread over tasks.  Pairs are counted where they
    arise; the shuffle carries one row per distinct pair and task.
    """
    sizes = likes.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / block).alias("_blocks"))
    blocks = (likes.join(sizes, "user_id")
              .groupBy("user_id", F.pmod(F.xxhash64("item_id"), "_blocks").alias("_block"))
              .agg(F.collect_list("item_id").alias("items")))
    left = blocks.select("user_id", F.col("_block").alias("_a"), F.col("items").alias("_left"))
    right = blocks.select("user_id", F.col("_block").alias("_b"), F.col("items").alias("_right"))
    pairs = (left.join(right, "user_id").where("_a <= _b").repartition("user_id", "_a", "_b")
             .select("_a", "_b", F.explode("_left").alias("_x"), "_right")
             .select("_a", "_b", "_x", F.explode("_right").alias("_y"))
             .where("_a < _b or _x < _y"))
    return (pairs.groupBy(F.least("_x", "_y").alias("item_id"), F.greatest("_x", "_y").alias("similar_id"))
            .agg(F.count(F.lit(1)).alias("common")))


def similar_items(likes: DataFrame, k: int) -> DataFrame:
    """The ``k`` items whose fans overlap most with each item's own.

    Similarity is the share of users who like both among those who like either;
    equal ones are ranked by ``similar_id``.
    """
    fans = likes.groupBy("item_id").agg(F.count(F.lit(1)).alias("fans"))
    similarity = F.col("common") / (F.col("fans") + F.col("similar_fans") - F.col("common"))
    scored = (common_fans(likes).join(fans, "item_id")
              .join(fans.select(F.col("item_id").alias("similar_id"), F.col("fans").alias("similar_fans")), "similar_id")
              .select("item_id", "similar_id", similarity.alias("similarity")))
    both = scored.select("similarity", F.explode(F.array(
        F.struct("item_id", "similar_id"),
        F.struct(F.col("similar_id").alias("item_id"), F.col("item_id").alias("similar_id")))).alias("_pair"))
    order = Window.partitionBy("item_id").orderBy(F.col("similarity").desc(), "similar_id")
    return (both.select("_pair.item_id", "_pair.similar_id", "similarity")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
