"""Evaluation of scored rows: accuracy, confusion, class rates, ROC and PR areas, RMSE."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.common import cumulative


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: share of rows whose prediction equals the label, and the row count."""
    hit = F.when(F.col(prediction) == F.col(label), 1).otherwise(0)
    return scored.agg(
        (F.sum(hit) / F.count(F.lit(1))).cast("double").alias("accuracy"),
        F.count(F.lit(1)).alias("n"))


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                     classes: DataFrame | None = None) -> DataFrame:
    """Counts of (label, prediction) pairs; with ``classes`` (one column ``c``)
    every pair of the class grid appears, zeros included."""
    counts = scored.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("n"))
    if classes is None:
        return counts
    grid = (classes.select(F.col("c").alias(label))
            .crossJoin(classes.select(F.col("c").alias(prediction))))
    return (grid.join(counts, [label, prediction], "left")
            .select(label, prediction, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def class_rates(confusion: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """True and false positive rate of every class from a full confusion grid."""
    total = confusion.agg(F.sum("n").alias("_all"))
    actual = confusion.groupBy(label).agg(F.sum("n").alias("_actual"))
    predicted = (confusion.groupBy(prediction).agg(F.sum("n").alias("_pred"))
                 .withColumnRenamed(prediction, label))
    tp = (confusion.where(F.col(label) == F.col(prediction))
          .select(label, F.col("n").alias("_tp")))
    rows = (actual.join(predicted, label, "full").join(tp, label, "left")
            .crossJoin(F.broadcast(total)).fillna(0, ["_actual", "_pred", "_tp"]))
    fn = F.col("_actual") - F.col("_tp")
    fp = F.col("_pred") - F.col("_tp")
    tn = F.col("_all") - F.col("_actual") - fp
    return rows.select(label,
                       F.try_divide(F.col("_tp").cast("double"), (F.col("_tp") + fn).cast("double")).alias("tpr"),
                       F.try_divide(fp.cast("double"), (fp + tn).cast("double")).alias("fpr"))


def _score_counts(scored: DataFrame, score: str, label: str) -> DataFrame:
    """Positives and negatives per distinct score; one row per distinct score."""
    return scored.groupBy(score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("_pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("_neg"))


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Rank-sum ROC area (ties worth one half) with the class counts.

    Rows are first reduced to one row per distinct score; the negatives
    below each score are a distributed running sum over the sorted scores.
    """
    per_score = _score_counts(scored, score, label)
    ranked = cumulative(per_score, [F.col(score).asc()], ["_neg"], inclusive=False)
    ranked = ranked.withColumn("_neg_below", F.coalesce(F.col("cum__neg"), F.lit(0)))
    totals = ranked.agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") * 0.5)).alias("_u"),
        F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return totals.select(auc.cast("double").alias("auc"),
                         F.coalesce(F.col("n_pos"), F.lit(0)).cast("long").alias("n_pos"),
                         F.coalesce(F.col("n_neg"), F.lit(0)).cast("long").alias("n_neg"))


def pr_auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Trapezoidal area under the precision-recall curve.

    One point per distinct score t (predict positive when score >= t), from
    the highest score down, preceded by (0, precision of the first point).
    The previous point of each point is its running counts minus its own
    counts, so the curve needs running sums only.
    """
    per_score = _score_counts(scored, score, label)
    pts = cumulative(per_score, [F.col(score).desc()], ["_pos", "_neg"])
    total_pos = per_score.agg(F.sum("_pos").alias("_P"))
    tp, fp = F.col("cum__pos"), F.col("cum__neg")
    prev_tp, prev_fp = tp - F.col("_pos"), fp - F.col("_neg")
    precision = tp / (tp + fp)
    prev_precision = F.when(prev_tp + prev_fp == 0, precision).otherwise(prev_tp / (prev_tp + prev_fp))
    pts = pts.crossJoin(F.broadcast(total_pos))
    area = F.sum(F.try_divide(tp - prev_tp, F.col("_P")) * (precision + prev_precision) / 2)
    result = pts.agg(area.alias("_area"), F.max("_P").alias("_P"))
    return result.select(F.when(F.col("_P") > 0, F.col("_area")).cast("double").alias("auc"))


def squared_error(scored: DataFrame, actual: str = "rating", predicted: str = "prediction",
                  total: DataFrame | None = None) -> DataFrame:
    """``mse, rmse, n_scored`` over scored rows (and ``n_total`` from ``total``)."""
    err = F.pow(F.col(actual) - F.col(predicted), 2)
    out = scored.agg(F.avg(err).alias("mse"), F.count(F.lit(1)).alias("n_scored"))
    out = out.select("mse", F.sqrt("mse").alias("rmse"), "n_scored")
    if total is not None:
        out = out.crossJoin(total.agg(F.count(F.lit(1)).alias("n_total")))
    return out
