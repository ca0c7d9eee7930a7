"""Spam filtering of mail lines.

Training lines come from ``spam/`` (label 1) and ``ham/`` (label 0) files, one
message per line.  Features are counts of the raw space-split tokens in 100
hashed slots; the model is a binary logistic regression saved once and reused.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.hashing import hashed_slot
from kestrel.functions.text import space_tokens
from kestrel.session import job_dir, path_exists
from kestrel.tables import read_table, table_path

SPAM_SLOTS = 100


def token_split(spark: SparkSession, root: str) -> DataFrame:
    mail = read_table(spark, root, "mail_lines")
    return mail.select("path", "line_no", space_tokens("line").alias("tokens"))


def spam_ham_union(spark: SparkSession, root: str) -> DataFrame:
    """Spam lines labelled 1.0 and ham lines 0.0, as a bag union."""
    mail = read_table(spark, root, "mail_lines")
    parts = [mail.where(F.col("path").startswith(prefix))
             .select("path", "line_no", F.col("line").alias("text"), F.lit(value).alias("label"))
             for prefix, value in (("spam/", 1.0), ("ham/", 0.0))]
    return parts[0].unionByName(parts[1])


def hashed_count_vector(text_col: str, num_slots: int = SPAM_SLOTS) -> Column:
    """Dense counts of space-split tokens per hashed slot, as an ML vector."""
    slots = F.transform(space_tokens(text_col), lambda t: hashed_slot(t, num_slots))
    count = lambda own: F.transform(F.sequence(F.lit(0), F.lit(num_slots - 1)),
                                    lambda i: F.size(F.filter(own, lambda s: s == i)).cast("double"))
    # As an element of an outer array the slots are computed once, not for every count.
    return array_to_vector(F.transform(F.array(slots), count)[0])


def spam_model_dir(spark: SparkSession, root: str) -> str:
    return job_dir(spark, "spam_filter", table_path(root, "mail_lines"))


def fit_or_load_spam_filter(spark: SparkSession, root: str) -> PipelineModel:
    """Logistic regression over the hashed counts, saved once and reused."""
    folder = spam_model_dir(spark, root)
    if path_exists(spark, f"{folder}/metadata/_SUCCESS"):
        return PipelineModel.load(folder)
    train = spam_ham_union(spark, root).withColumn("features", hashed_count_vector("text"))
    lr = LogisticRegression(maxIter=100, regParam=0.0, featuresCol="features", labelCol="label")
    model = PipelineModel(stages=[lr.fit(train)])
    model.write().overwrite().save(folder)
    return PipelineModel.load(folder)


def score_lines(model: PipelineModel, lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Add ``prediction`` and spam ``probability`` to each line (none dropped)."""
    scored = model.transform(lines.withColumn("features", hashed_count_vector(text_col)))
    return (scored.withColumn("probability", vector_to_array("probability")[1])
            .drop("features", "rawPrediction"))


def spam_filter_training(spark: SparkSession, root: str) -> DataFrame:
    model = fit_or_load_spam_filter(spark, root)
    train = spam_ham_union(spark, root)
    return score_lines(model, train, "text").select("path", "line_no", "label", "prediction",
                                                    "probability")
