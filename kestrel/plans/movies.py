"""Movie lists for users: what fans also liked, and how often recommendations hit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import recommend
from kestrel.operators.ratings import split_by_digit
from kestrel.operators.similar import similar_items
from kestrel.plans import ratings
from kestrel.session import cut_lineage
from kestrel.tables import read_table

LIKED = 4
LIST_LENGTH = 50


def similar_movies(spark: SparkSession, root: str) -> DataFrame:
    """Per movie, the fifty movies whose fans overlap most with its own."""
    likes = ratings.ratings_clean(spark, root).where(F.col("rating") >= LIKED).select("user_id", "item_id")
    titles = (read_table(spark, root, "movies").groupBy(F.col("item_id").alias("similar_id"))
              .agg(F.min("title").alias("title")))
    return (similar_items(likes, LIST_LENGTH).join(titles, "similar_id")
            .select("item_id", "rank", "similar_id", "title", "similarity"))


def recommendation_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of held-out likes among their users' fifty recommendations, by the tuned model and by popularity.

    Movies that a user rated in training, in validation or in the app are never
    recommended to that user and never count as targets.
    """
    rows = split_by_digit(ratings.ratings_clean(spark, root))
    personal = ratings.personal_positive_ratings(spark, root).select("user_id", "item_id")
    train = rows.where(F.col("split") == "train")
    seen = rows.where(F.col("split") != "test").select("user_id", "item_id").union(personal).distinct()
    trained = train.select("user_id").union(personal.select("user_id")).distinct()
    targets = cut_lineage(rows.where((F.col("split") == "test") & (F.col("rating") >= LIKED)).select("user_id", "item_id")
                          .join(seen, ["user_id", "item_id"], "left_anti").join(trained, "user_id", "left_semi"))
    users = targets.select("user_id").distinct()
    seen = cut_lineage(seen.join(users, "user_id", "left_semi"))

    movies = read_table(spark, root, "movies")
    likes = train.where(F.col("rating") >= LIKED).groupBy("item_id").agg(F.count(F.lit(1)).alias("score"))
    popular = recommend.ranked_catalogue(
        movies.select("item_id").distinct().join(likes, "item_id", "left").fillna(0, "score"), "score")
    model, _ = ratings.tune_and_save(spark, root)
    lists = {"model": recommend.recommend_unseen(model, users, seen, LIST_LENGTH, movies),
             "popular": recommend.top_unseen(users, popular, seen, LIST_LENGTH)}

    hits = [targets.join(found.select("user_id", "item_id"), ["user_id", "item_id"])
            .agg(F.count(F.lit(1)).alias("n_hits")).select(F.lit(method).alias("method"), "n_hits")
            for method, found in lists.items()]
    totals = targets.agg(F.count_distinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_targets"))
    rate = F.when(F.col("n_targets") > 0, F.col("n_hits") / F.col("n_targets"))
    return (hits[0].union(hits[1]).crossJoin(totals)
            .select("method", "n_users", "n_targets", "n_hits", rate.alias("hit_rate")))
