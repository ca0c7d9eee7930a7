"""Operators over clean ratings: splits, summaries, merges, exports and
rating-class evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.sources.ratings import is_half_star


def split_by_digit(ratings: DataFrame, col: str = "ts") -> DataFrame:
    """``split``: train for last digit 0-5, validation for 6-7, test for 8-9."""
    digit = F.pmod(F.col(col), F.lit(10))
    split = (F.when(digit <= 5, "train").when(digit <= 7, "validation")
             .when(digit <= 9, "test"))
    return ratings.withColumn("split", split)


def split_counts(ratings: DataFrame) -> DataFrame:
    return (split_by_digit(ratings.where(F.col("ts").isNotNull()))
            .groupBy("split").agg(F.count(F.lit(1)).alias("n")))


def rating_summary(ratings: DataFrame) -> DataFrame:
    return ratings.agg(F.count(F.lit(1)).alias("n_ratings"),
                       F.count_distinct("user_id").alias("n_users"),
                       F.count_distinct("item_id").alias("n_items"))


def positive_ratings(parsed_feed: DataFrame) -> DataFrame:
    """Submissions rated above 0 (0 means not seen); fails if none remain."""
    kept = parsed_feed.where(F.col("rating") > 0).select(
        "submission_id", "user_id", "item_id", "rating", "ts")
    if kept.isEmpty():
        raise ValueError("no positive personal rating remains")
    return kept


def training_set(clean: DataFrame, personal: DataFrame) -> DataFrame:
    """The training split of the history plus all positive personal ratings."""
    history = (split_by_digit(clean).where(F.col("split") == "train")
               .select("user_id", "item_id", "rating", F.lit("history").alias("source")))
    own = personal.select("user_id", "item_id", "rating", F.lit("personal").alias("source"))
    return history.unionByName(own)


def upsert(base: DataFrame, parsed_feed: DataFrame, movies: DataFrame) -> DataFrame:
    """Merge valid submissions into ``base``: the greater ts wins, an update on ties.

    Updates are half-star ratings with a time stamp for catalogue movies; of
    several for one pair the greatest ts, then the highest submission id wins.
    Applying the same feed again changes nothing.
    """
    known = movies.select("item_id").distinct()
    updates = (parsed_feed.where(is_half_star(F.col("rating")) & F.col("ts").isNotNull())
               .join(known, "item_id", "left_semi"))
    latest = (updates.groupBy("user_id", "item_id")
              .agg(F.max(F.struct("ts", "submission_id", "rating")).alias("_u"))
              .select("user_id", "item_id", F.col("_u.rating").alias("u_rating"),
                      F.col("_u.ts").alias("u_ts")))
    if "source" not in base.columns:
        base = base.withColumn("source", F.lit("base"))
    merged = base.join(latest, ["user_id", "item_id"], "full")
    take_update = F.col("u_ts").isNotNull() & (F.col("ts").isNull() | (F.col("u_ts") >= F.col("ts")))
    return merged.select(
        "user_id", "item_id",
        F.when(take_update, F.col("u_rating")).otherwise(F.col("rating")).alias("rating"),
        F.when(take_update, F.col("u_ts")).otherwise(F.col("ts")).alias("ts"),
        F.when(take_update, F.lit("update")).otherwise(F.col("source")).alias("source"))


def merge_log(base: DataFrame, submissions: DataFrame, movies: DataFrame) -> DataFrame:
    """Effect of merging ``submissions`` into ``base`` one by one, in order of their ids.

    ``action`` is ``inserted``, ``updated`` (at least as new as the stored
    rating), ``stale`` or, for rows that ``upsert`` ignores, ``rejected``.  The
    stored rating is the newest so far, hence a running maximum per pair.
    """
    known = movies.select("item_id", F.lit(True).alias("known")).distinct()
    valid = F.coalesce(is_half_star(F.col("rating")) & F.col("ts").isNotNull() & F.col("known"), F.lit(False))
    checked = submissions.join(known, "item_id", "left").withColumn("valid", valid)
    updates = checked.where("valid").select("submission_id", "user_id", "item_id", "rating", "ts")
    touched = base.select("user_id", "item_id", "rating", "ts").join(updates, ["user_id", "item_id"], "left_semi")
    rows = updates.unionByName(touched, allowMissingColumns=True)
    # Stored rows have no submission id: they come first and lose ties.
    pair = Window.partitionBy("user_id", "item_id").orderBy("submission_id")
    newest = F.max(F.struct("ts", "submission_id", "rating"))
    merged = (rows.withColumn("old", newest.over(pair.rowsBetween(Window.unboundedPreceding, -1)))
              .withColumn("new", newest.over(pair.rowsBetween(Window.unboundedPreceding, 0)))
              .where("submission_id is not null"))
    action = (F.when(F.col("old").isNull(), "inserted").when(F.col("ts") >= F.col("old.ts"), "updated").otherwise("stale"))
    return merged.select("submission_id", action.alias("action"), "user_id", "item_id", F.col("old.rating").alias("old_rating"),
                         F.col("new.rating").alias("new_rating")).unionByName(
        checked.where("not valid").select("submission_id", F.lit("rejected").alias("action")), allowMissingColumns=True)


def json_export(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One JSON object of string fields per rating with a rating and a ts."""
    titles = movies.select("item_id", "title")
    rows = ratings.where(F.col("rating").isNotNull() & F.col("ts").isNotNull()).join(
        titles, "item_id", "left")
    payload = F.struct(F.col("user_id").cast("string").alias("UserId"),
                       F.col("item_id").cast("string").alias("MovieId"),
                       F.col("rating").cast("string").alias("Rating"),
                       F.col("ts").cast("string").alias("TimeStamp"),
                       F.coalesce(F.col("title"), F.lit("")).alias("MovieTitle"))
    return rows.select("user_id", "item_id", "ts", F.to_json(payload).alias("json"))


def item_means(ratings: DataFrame) -> DataFrame:
    """Per item: rating sum, count and mean."""
    return ratings.groupBy("item_id").agg(F.sum("rating").alias("_sum"),
                                          F.count(F.lit(1)).alias("_cnt"),
                                          F.avg("rating").alias("item_mean"))


def round_half_up_mean(sum_col: Column, cnt_col: Column) -> Column:
    """Round sum/cnt half up exactly, for sums of half stars."""
    twice = F.round(sum_col * 2).cast("long")
    return F.floor((twice + cnt_col) / (cnt_col * 2)).cast("int")


def star_class_scores(clean: DataFrame) -> DataFrame:
    """Each rating's star class (rounded half up) and its movie's rounded mean."""
    means = item_means(clean)
    label = F.floor(F.col("rating") + 0.5).cast("int")
    return (clean.join(means, "item_id")
            .select("user_id", "item_id", "rating", label.alias("label"),
                    round_half_up_mean(F.col("_sum"), F.col("_cnt")).alias("prediction"),
                    F.col("item_mean")))
