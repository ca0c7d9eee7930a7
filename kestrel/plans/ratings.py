"""Rating jobs: cleaning, parsing submissions, splits, merges, exports,
rating-class evaluation, ALS and recommendations.

Ratings are ``user::item::rating::ts`` rows; clean ratings keep one current
rating per (user, item).  The last digit of ``ts`` splits them: 0-5 train,
6-7 validation, 8-9 test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import metrics, ratings as ops
from kestrel.operators import recommend
from kestrel.operators.persist import materialize
from kestrel.session import job_dir, path_exists
from kestrel.sources.ratings import clean_ratings, parse_rating_feed
from kestrel.tables import read_table, table_path


def _inputs(spark: SparkSession, root: str):
    return read_table(spark, root, "ratings"), read_table(spark, root, "movies")


def clean(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    raw, movies = _inputs(spark, root)
    return clean_ratings(raw, movies)


def ratings_clean(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned ratings, written with their quarantine and read back."""
    good, bad = clean(spark, root)
    out = job_dir(spark, "ratings_clean", table_path(root, "ratings"), table_path(root, "movies"))
    if not path_exists(spark, f"{out}/clean/_SUCCESS"):
        bad.write.mode("overwrite").parquet(f"{out}/quarantine")
        good.write.mode("overwrite").parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")


def feed(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return parse_rating_feed(read_table(spark, root, "rating_feed"))


def rating_feed_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed submissions, written with the quarantined ones and read back."""
    good, bad = feed(spark, root)
    out = job_dir(spark, "rating_feed_parse", table_path(root, "rating_feed"))
    if not path_exists(spark, f"{out}/parsed/_SUCCESS"):
        bad.write.mode("overwrite").parquet(f"{out}/quarantine")
        good.write.mode("overwrite").parquet(f"{out}/parsed")
    return spark.read.parquet(f"{out}/parsed")


def ratings_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw ratings that failed validation, with the reason."""
    _, bad = clean(spark, root)
    return bad


def rating_feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Submissions that could not be parsed, with the reason."""
    _, bad = feed(spark, root)
    return bad


def rating_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.rating_summary(read_table(spark, root, "ratings"))


def rating_split_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.split_counts(read_table(spark, root, "ratings"))


def personal_positive_ratings(spark: SparkSession, root: str) -> DataFrame:
    return ops.positive_ratings(_parsed_feed(spark, root))


def training_with_personal_ratings(spark: SparkSession, root: str) -> DataFrame:
    good, _ = clean(spark, root)
    return ops.training_set(good, personal_positive_ratings(spark, root))


def _parsed_feed(spark: SparkSession, root: str) -> DataFrame:
    good, _ = feed(spark, root)
    return good


def rated_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs rated in the history (valid or not) or in a well-formed submission."""
    raw = read_table(spark, root, "ratings").select("user_id", "item_id")
    return raw.unionByName(_parsed_feed(spark, root).select("user_id", "item_id")).distinct()


def _requesting_users(spark: SparkSession, root: str) -> DataFrame:
    return _parsed_feed(spark, root).select("user_id").distinct()


def unrated_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Every (requesting user, catalogue movie) pair the user has not rated.

    The result is by definition users × catalogue minus rated pairs, so it is
    built as that product with the catalogue broadcast after a size check.
    """
    _, movies = _inputs(spark, root)
    users = _requesting_users(spark, root)
    catalogue = movies.select("item_id").distinct()
    return (users.crossJoin(catalogue)
            .join(rated_pairs(spark, root), ["user_id", "item_id"], "left_anti"))


def popular_unseen_top_items(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """Per requesting user, the k unrated movies liked (>= 4) by most users."""
    good, _ = clean(spark, root)
    _, movies = _inputs(spark, root)
    likes = (good.where(F.col("rating") >= 4).groupBy("item_id")
             .agg(F.count_distinct("user_id").alias("score")))
    items = (movies.select("item_id").distinct().join(likes, "item_id", "left")
             .select("item_id", F.coalesce(F.col("score"), F.lit(0)).cast("long").alias("score")))
    ranked = recommend.ranked_catalogue(items, "score")
    top = recommend.top_unseen(_requesting_users(spark, root), ranked, rated_pairs(spark, root), k)
    titles = movies.select("item_id", "title")
    return top.join(titles, "item_id").select("user_id", "rank", "item_id", "title", "score")


SUBMISSION = "submission_id long, user_id long, item_id long, rating double, ts long"


def receive_submissions(spark: SparkSession, root: str) -> str:
    """Add the feed's new submissions to those of earlier feeds; returns the folder of them all.

    Malformed ones are kept by id only.  A submission already stored is not
    stored again, so repeating a feed, or a run that failed, changes nothing.
    """
    folder = job_dir(spark, "rating_submissions", root, stamp_inputs=False)
    good, bad = feed(spark, root)
    rows = good.drop("title").unionByName(bad.select("submission_id"), allowMissingColumns=True)
    stored = path_exists(spark, folder)
    if stored:
        rows = rows.join(spark.read.schema(SUBMISSION).parquet(folder).select("submission_id"), "submission_id", "left_anti")
    if not stored or not rows.isEmpty():
        rows.write.mode("append").parquet(folder)
    return folder


def ratings_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The stored rating table after merging the feed; merges of earlier feeds stay.

    Each change writes a new version, so a failed write leaves the last one readable.
    """
    received = receive_submissions(spark, root)
    good, _ = clean(spark, root)
    out = job_dir(spark, "ratings_upsert", table_path(root, "ratings"), table_path(root, "movies"), received)
    return materialize(spark, f"{out}/table", lambda: ops.upsert(
        good, spark.read.schema(SUBMISSION).parquet(received), read_table(spark, root, "movies")))


def rating_merge_log(spark: SparkSession, root: str) -> DataFrame:
    """What each submission, merged in order of its id, changed in the rating table."""
    received = spark.read.schema(SUBMISSION).parquet(receive_submissions(spark, root))
    good, _ = clean(spark, root)
    return ops.merge_log(good, received, read_table(spark, root, "movies"))


def ratings_json_export(spark: SparkSession, root: str) -> DataFrame:
    raw, movies = _inputs(spark, root)
    out = ops.json_export(raw, movies)
    folder = job_dir(spark, "ratings_json_export", table_path(root, "ratings"),
                     table_path(root, "movies"))
    if not path_exists(spark, f"{folder}/json/_SUCCESS"):
        out.select("json").write.mode("overwrite").text(f"{folder}/json")
    return out


def _split_clean(spark: SparkSession, root: str) -> DataFrame:
    good, _ = clean(spark, root)
    return ops.split_by_digit(good)


def rating_error_item_mean(spark: SparkSession, root: str) -> DataFrame:
    """Squared error of predicting test ratings by the movie's mean training rating."""
    rows = _split_clean(spark, root)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test").select("user_id", "item_id", "rating")
    means = ops.item_means(train).select("item_id", F.col("item_mean").alias("prediction"))
    predicted = test.join(means, "item_id").select("user_id", "item_id", "prediction")
    scored = test.join(predicted, ["user_id", "item_id"])
    return metrics.squared_error(scored, total=test).select("mse", "rmse", "n_scored", "n_total")


def als_rating_predictions(spark: SparkSession, root: str) -> DataFrame:
    """ALS (rank 10, 20 iterations, λ 0.01) on train, predictions for test."""
    rows = _split_clean(spark, root)
    model = recommend.fit_als(rows.where(F.col("split") == "train"), rank=10, max_iter=20, reg=0.01)
    test = rows.where(F.col("split") == "test").select("user_id", "item_id", "rating")
    return recommend.predict_pairs(model, test).select("user_id", "item_id", "rating", "prediction")


def mean_baseline_improvement(spark: SparkSession, root: str,
                              model_rmse: float | None = None) -> DataFrame:
    """Test RMSE of the mean of train and validation ratings against a model's RMSE.

    Without ``model_rmse`` the RMSE of the ALS test predictions is used.
    """
    rows = _split_clean(spark, root)
    fit = rows.where(F.col("split") != "test")
    test = rows.where(F.col("split") == "test")
    if model_rmse is None:
        model_rmse = recommend.rmse(als_rating_predictions(spark, root)).first()["rmse"]
    mean = fit.agg(F.avg("rating").alias("mean"))
    base = (test.crossJoin(F.broadcast(mean))
            .agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("mean"), 2))).alias("baseline_rmse"),
                 F.count(F.lit(1)).alias("n_test")))
    out = mean.crossJoin(base).withColumn("model_rmse", F.lit(model_rmse).cast("double"))
    pct = F.when(F.col("baseline_rmse") != 0,
                 (F.col("baseline_rmse") - F.col("model_rmse")) / F.col("baseline_rmse") * 100)
    return out.select("mean", "baseline_rmse", "model_rmse", pct.alias("improvement_pct"), "n_test")


def _star_scores(spark: SparkSession, root: str) -> DataFrame:
    good, _ = clean(spark, root)
    return ops.star_class_scores(good)


def _star_grid(spark: SparkSession) -> DataFrame:
    return spark.range(1, 6).select(F.col("id").cast("int").alias("c"))


def rating_class_confusion(spark: SparkSession, root: str) -> DataFrame:
    return metrics.confusion_matrix(_star_scores(spark, root), classes=_star_grid(spark))


def rating_class_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return metrics.accuracy(_star_scores(spark, root))


def rating_class_rates(spark: SparkSession, root: str) -> DataFrame:
    confusion = rating_class_confusion(spark, root)
    return metrics.class_rates(confusion).select("label", "tpr", "fpr")


def _like_scores(spark: SparkSession, root: str) -> DataFrame:
    return (_star_scores(spark, root)
            .select(F.col("item_mean").alias("score"),
                    F.when(F.col("rating") >= 4, 1).otherwise(0).alias("label")))


def like_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return metrics.roc_auc(_like_scores(spark, root))


def like_pr_auc(spark: SparkSession, root: str) -> DataFrame:
    return metrics.pr_auc(_like_scores(spark, root))


def _validation(spark: SparkSession, root: str) -> DataFrame:
    return (_split_clean(spark, root).where(F.col("split") == "validation")
            .select("user_id", "item_id", "rating"))


def als_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Validation RMSE of the eight ALS settings, as stored with the tuned model."""
    _, folder = tune_and_save(spark, root)
    return spark.read.parquet(f"{folder}/grid")


def _model_dir(spark: SparkSession, root: str) -> str:
    return job_dir(spark, "movie_recommendation",
                   *[table_path(root, t) for t in ("ratings", "movies", "rating_feed")])


def tune_and_save(spark: SparkSession, root: str) -> tuple[recommend.RatingModel, str]:
    """Tune on train + personal ratings, report RMSEs, save the best model.

    Writes ``grid`` (validation RMSE of every setting), ``test`` (test RMSE
    and the mean-baseline improvement) and ``model`` below the job folder.
    The saved model is loaded instead of retuning when it exists.
    """
    folder = _model_dir(spark, root)
    if recommend.RatingModel.is_saved(spark, f"{folder}/model"):
        return recommend.RatingModel.load(spark, f"{folder}/model"), folder
    report, best = recommend.grid_search(training_with_personal_ratings(spark, root),
                                         _validation(spark, root))
    report.write.mode("overwrite").parquet(f"{folder}/grid")
    test = (_split_clean(spark, root).where(F.col("split") == "test")
            .select("user_id", "item_id", "rating"))
    test_rmse = recommend.rmse(recommend.predict_pairs(best, test)).first()["rmse"]
    mean_baseline_improvement(spark, root, test_rmse).write.mode("overwrite").parquet(f"{folder}/test")
    best.save(f"{folder}/model")
    return recommend.RatingModel.load(spark, f"{folder}/model"), folder


def movie_recommendation(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """Top ``k`` unseen movies per requesting user from the tuned ALS model."""
    model, _ = tune_and_save(spark, root)
    users = personal_positive_ratings(spark, root).select("user_id").distinct()
    movies = read_table(spark, root, "movies")
    recs = recommend.recommend_unseen(model, users, rated_pairs(spark, root), k, movies)
    titles = movies.select("item_id", "title")
    return recs.join(titles, "item_id").select("user_id", "rank", "item_id", "title", "score")
