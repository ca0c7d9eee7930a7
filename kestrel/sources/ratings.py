"""Ratings, the movie catalogue and app-submitted ratings.

Validation never drops a row silently: each invalid row goes to a quarantine
frame with a reason, next to the clean frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import trim_ws

HALF_STAR_MIN = 0.5
HALF_STAR_MAX = 5.0


def is_half_star(col: Column) -> Column:
    return col.between(HALF_STAR_MIN, HALF_STAR_MAX) & ((col * 2) == F.floor(col * 2))


def catalogue_items(movies: DataFrame) -> DataFrame:
    return movies.select("item_id").distinct()


def validate_ratings(ratings: DataFrame, movies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw ratings into valid rows and quarantined rows with a ``reason``.

    Valid: rating and ts present, rating a multiple of 0.5 in [0.5, 5], and
    the item in the catalogue.
    """
    known = catalogue_items(movies).withColumn("_known", F.lit(True))
    flagged = ratings.join(known, "item_id", "left")
    reason = (F.when(F.col("rating").isNull(), "null rating")
              .when(F.col("ts").isNull(), "null ts")
              .when(~F.col("rating").between(HALF_STAR_MIN, HALF_STAR_MAX), "rating out of range")
              .when((F.col("rating") * 2) != F.floor(F.col("rating") * 2), "rating not a half star")
              .when(F.col("_known").isNull(), "unknown item"))
    flagged = flagged.withColumn("reason", reason).drop("_known")
    cols = ["user_id", "item_id", "rating", "ts"]
    return flagged.where(F.col("reason").isNull()).select(*cols), \
        flagged.where(F.col("reason").isNotNull()).select(*cols, "reason")


def latest_per_pair(valid: DataFrame) -> DataFrame:
    """One row per (user_id, item_id): greatest ts, then highest rating."""
    best = F.max(F.struct("ts", "rating")).alias("_best")
    return (valid.groupBy("user_id", "item_id").agg(best)
            .select("user_id", "item_id", F.col("_best.rating").alias("rating"),
                    F.col("_best.ts").alias("ts")))


def clean_ratings(ratings: DataFrame, movies: DataFrame) -> tuple[DataFrame, DataFrame]:
    valid, quarantine = validate_ratings(ratings, movies)
    return latest_per_pair(valid), quarantine


_INTEGER = r"^[0-9]+\z"
_DECIMAL = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def parse_rating_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed submissions and quarantined ones (with a ``reason``).

    Fields are trimmed of white space; ids must be base-10 integers fitting
    64 bits and the rating a decimal from 0 to 5.  The time stamp becomes null
    when it is empty or not an integer; the title is kept as given.
    """
    user = trim_ws("user_id")
    movie = trim_ws("movie_id")
    rating = trim_ws("rating")
    user_id = user.try_cast("bigint")
    item_id = movie.try_cast("bigint")
    value = rating.try_cast("double")
    reason = (F.when(user.isNull() | ~user.rlike(_INTEGER) | user_id.isNull(), "bad user_id")
              .when(movie.isNull() | ~movie.rlike(_INTEGER) | item_id.isNull(), "bad movie_id")
              .when(rating.isNull() | ~rating.rlike(_DECIMAL) | value.isNull(), "bad rating")
              .when(~value.between(0.0, 5.0), "rating out of range"))
    typed = feed.select(
        "submission_id", user_id.alias("user_id"), item_id.alias("item_id"),
        value.alias("rating"), trim_ws("time_stamp").try_cast("bigint").alias("ts"),
        F.col("movie_title").alias("title"), reason.alias("reason"))
    good = typed.where(F.col("reason").isNull()).drop("reason")
    bad = (feed.join(typed.where(F.col("reason").isNotNull()).select("submission_id", "reason"),
                     "submission_id"))
    return good, bad
