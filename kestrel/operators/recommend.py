"""Collaborative filtering with explicit-feedback ALS, and top-k unseen items.

Top-k of unseen items by a score that all users share never sorts every (user,
item) pair: a user who has rated r catalogue items finds its k best unseen items
among the k + r best items overall, so each user expands to k + r ranked positions
that are joined to the ranked catalogue by position.  Scores that a model gives to
each pair are compared in blocks of users and items.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators.common import dense_index
from kestrel.session import path_exists
from kestrel.shipping import ship_by_value

ship_by_value(__name__)

USER_BLOCK = 1 << 15
ITEM_BLOCK = 1 << 17
USERS_AT_ONCE = 64  # with a full block of items their scores take 32 MB
SCORE_BIN = 64


@dataclass(frozen=True)
class RatingModel:
    """An ALS model with the dense codes that stand for its ids.

    ALS takes 32-bit ids only; ``users`` (``user_id, user_code``) and ``items``
    (``item_id, item_code``) number the 64-bit ids seen in training.
    """

    als: ALSModel | None
    users: DataFrame
    items: DataFrame

    def encode(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` with their codes; pairs with an id unseen in training are dropped."""
        return pairs.join(self.users, "user_id").join(self.items, "item_id")

    def save(self, path: str) -> None:
        self.users.write.mode("overwrite").parquet(f"{path}/users")
        self.items.write.mode("overwrite").parquet(f"{path}/items")
        self.als.write().overwrite().save(f"{path}/als")

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """True when the part that ``save`` writes last is complete."""
        return path_exists(spark, f"{path}/als/itemFactors/_SUCCESS")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingModel:
        return cls(ALSModel.load(f"{path}/als"), spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/items"))


def _number_ids(train: DataFrame) -> RatingModel:
    """The id codes of ``train``, still without a model."""
    codes = [dense_index(train.select(f"{kind}_id").dropna().distinct(), [f"{kind}_id"], f"{kind}_code")
             .withColumn(f"{kind}_code", F.col(f"{kind}_code").cast("int")) for kind in ("user", "item")]
    return RatingModel(None, *codes)


def _fit(coded: DataFrame, codes: RatingModel, rank: int, max_iter: int, reg: float, seed: int) -> RatingModel:
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, implicitPrefs=False,
              userCol="user_code", itemCol="item_code", ratingCol="rating",
              coldStartStrategy="drop", seed=seed, nonnegative=False)
    return replace(codes, als=als.fit(coded.select("user_code", "item_code", F.col("rating").cast("float"))))


def fit_als(train: DataFrame, rank: int, max_iter: int, reg: float, seed: int = 42) -> RatingModel:
    """Explicit-feedback ALS over ``user_id, item_id, rating`` with ids of up to 64 bits."""
    codes = _number_ids(train)
    return _fit(codes.encode(train), codes, rank, max_iter, reg, seed)


def predict_pairs(model: RatingModel, pairs: DataFrame) -> DataFrame:
    """Predicted rating for the pairs the model knows (others dropped)."""
    return model.als.transform(model.encode(pairs)).select(*pairs.columns, F.col("prediction").cast("double"))


def rmse(predictions: DataFrame) -> DataFrame:
    return predictions.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"),
                           F.count(F.lit(1)).alias("n_scored"))


def grid_search(train: DataFrame, validation: DataFrame, ranks=(8, 12), regs=(0.1, 10.0),
                iters=(10, 20), seed: int = 42, parallelism: int = 4) -> tuple[DataFrame, RatingModel]:
    """Fit every setting on ``train``; the lowest validation RMSE wins, the
    first setting (by rank, reg, iters) on ties.  No refit.

    Up to ``parallelism`` settings are fitted at once (separate Spark jobs
    from driver threads), as Spark ML's own tuning does.
    """
    spark = train.sparkSession
    codes = _number_ids(train)
    train, validation = [codes.encode(rows.select("user_id", "item_id", "rating")).persist() for rows in (train, validation)]
    settings = [(rank, float(reg), it) for rank in sorted(ranks) for reg in sorted(regs) for it in sorted(iters)]

    def evaluate(setting):
        rank, reg, it = setting
        model = _fit(train, codes, rank, it, reg, seed)
        res = rmse(model.als.transform(validation)).first()
        return model, res["rmse"], res["n_scored"]

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(evaluate, settings))
    train.unpersist()
    validation.unpersist()
    scores = [r[1] for r in results]
    valid = [v for v in scores if v is not None]
    best_index = scores.index(min(valid)) if valid else None
    report = spark.createDataFrame(
        [(rank, reg, it, value, n, i == best_index)
         for i, ((rank, reg, it), (_, value, n)) in enumerate(zip(settings, results))],
        "rank int, reg double, iters int, rmse double, n_scored bigint, is_best boolean")
    return report, (results[best_index][0] if best_index is not None else None)


def ranked_catalogue(items: DataFrame, score: str) -> DataFrame:
    """Catalogue positions 0.. by score descending, then item_id ascending."""
    return dense_index(items, [F.col(score).desc(), F.col("item_id").asc()], name="_gpos")


POSITION_CHUNK = 4096


def top_unseen(users: DataFrame, ranked: DataFrame, rated: DataFrame, k: int,
               score: str = "score") -> DataFrame:
    """Best ``k`` catalogue items per user among those it has not rated.

    ``ranked`` has ``item_id, score, _gpos``; ``rated`` the (user_id, item_id)
    pairs to exclude (only catalogue items matter).  Each user's k + r
    candidate positions are generated in chunks of ``POSITION_CHUNK`` that
    are spread over tasks first, so a user with a huge rated count does not
    land in one task; the per-user top-k is then a group-limited window.
    """
    rated = rated.join(ranked.select("item_id"), "item_id", "left_semi").distinct()
    per_user = rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("_r"))
    n_items = ranked.agg(F.count(F.lit(1)).alias("_m"))
    needed = (users.select("user_id").distinct().join(per_user, "user_id", "left")
              .crossJoin(F.broadcast(n_items))
              .select("user_id", F.least(F.lit(k) + F.coalesce(F.col("_r"), F.lit(0)), F.col("_m"))
                      .alias("_need"))
              .where(F.col("_need") > 0))
    chunks = (needed.select("user_id", "_need", F.explode(F.sequence(
        F.lit(0), F.floor((F.col("_need") - 1) / POSITION_CHUNK).cast("int"))).alias("_chunk"))
        .repartition("user_id", "_chunk"))
    wanted = chunks.select("user_id", F.explode(F.sequence(
        F.col("_chunk") * POSITION_CHUNK,
        F.least((F.col("_chunk") + 1) * POSITION_CHUNK, F.col("_need")) - 1)).alias("_gpos"))
    candidates = (wanted.join(ranked, "_gpos")
                  .join(rated, ["user_id", "item_id"], "left_anti"))
    order = Window.partitionBy("user_id").orderBy("_gpos")
    return (candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int"), "item_id", score))


def _best_unseen(k: int):
    """Finds, for each user of a group, the ``k`` best of the group's items that the user has not rated."""
    def best(users: pa.Table, items: pa.Table) -> pa.Table:
        if not len(users) or not len(items):
            return pa.table({"user_id": pa.array([], pa.int64()), "item_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        matrix = lambda rows: rows["features"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        items = items.sort_by("item_id")
        ids, factors = items["item_id"].to_numpy(), matrix(items)
        bins = -(-len(ids) // SCORE_BIN)
        found = []
        for start in range(0, len(users), USERS_AT_ONCE):
            some = users.slice(start, USERS_AT_ONCE)
            scores = np.full((len(some), bins * SCORE_BIN), -np.inf, np.float32)
            scores[:, :len(ids)] = matrix(some) @ factors.T
            rated = some["rated"].combine_chunks()
            row, item = np.repeat(np.arange(len(some)), rated.value_lengths()), rated.flatten().to_numpy()
            place = np.minimum(np.searchsorted(ids, item), len(ids) - 1)
            known = ids[place] == item
            scores[row[known], place[known]] = -np.inf
            # The k best scores are no lower than the k-th highest of the bins' maxima.
            binned = scores.reshape(len(some), bins, SCORE_BIN)
            highest = binned.max(axis=2)
            least = np.partition(highest, bins - k, axis=1)[:, bins - k] if bins > k else np.full(len(some), -np.inf, np.float32)
            row, bin_ = np.nonzero(highest >= least[:, None])
            at, place = np.nonzero((binned[row, bin_] >= least[row, None]) & (binned[row, bin_] > -np.inf))
            row, place = row[at], bin_[at] * SCORE_BIN + place
            order = np.lexsort((place, -scores[row, place], row))
            row, place = row[order], place[order]
            first = np.arange(len(row)) - np.searchsorted(row, row) < k
            row, place = row[first], place[first]
            found.append(pa.table({"user_id": some["user_id"].to_numpy()[row], "item_id": ids[place],
                                   "score": scores[row, place].astype(np.float64)}))
        return pa.concat_tables(found)
    return best


def recommend_unseen(model: RatingModel, users: DataFrame, rated: DataFrame, k: int,
                     catalogue: DataFrame) -> DataFrame:
    """Best ``k`` predicted catalogue items per user that the user has not rated.

    Every user meets every item of the catalogue that the model knows, in blocks of
    ``USER_BLOCK`` users and ``ITEM_BLOCK`` items.  A block passes on ``k`` items per
    user, however many the user has rated.  Users unknown to the model get no rows.
    """
    block = lambda code, size: F.floor(F.col(code) / size).cast("int")
    known = (model.items.join(catalogue.select(F.col("item_id").cast("long")).distinct(), "item_id", "left_semi")
             .withColumn("_items", block("item_code", ITEM_BLOCK)))
    users = users.select("user_id").distinct().join(model.users, "user_id").withColumn("_users", block("user_code", USER_BLOCK))
    seen = (rated.join(users, "user_id", "left_semi").join(known, "item_id")
            .groupBy("user_id", "_items").agg(F.collect_set(F.col("item_id").cast("long")).alias("rated")))
    asking = (users.join(model.als.userFactors.withColumnRenamed("id", "user_code"), "user_code")
              .crossJoin(F.broadcast(known.select("_items").distinct()))
              .join(seen, ["user_id", "_items"], "left")
              .select("_users", "_items", F.col("user_id").cast("long"), "features",
                      F.coalesce("rated", F.array().cast("array<long>")).alias("rated")))
    offered = (known.join(model.als.itemFactors.withColumnRenamed("id", "item_code"), "item_code")
               .crossJoin(F.broadcast(users.select("_users").distinct()))
               .select(F.col("_users").alias("_u"), F.col("_items").alias("_i"), "item_id", "features"))
    best = (asking.groupBy("_users", "_items").cogroup(offered.groupBy("_u", "_i"))
            .applyInArrow(_best_unseen(k), "user_id long, item_id long, score double"))
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item_id"))
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int"), "item_id", "score"))
