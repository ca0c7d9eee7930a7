"""Five-class sentiment learned from rated sentences.

Words, lower-cased, count once per sentence in hashed slots; a multinomial logistic
regression weighs them.  The model is saved once and serves other jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.persist import fit_or_load
from kestrel.plans.reports import confusion_report, with_accuracy
from kestrel.session import job_dir
from kestrel.tables import read_table, table_path

CLASSES = ("very negative", "negative", "neutral", "positive", "very positive")
WORD_SLOTS = 1 << 14


def has_text(text: str) -> Column:
    """Neither null nor only spaces, tabs and line breaks."""
    return F.coalesce(F.trim(F.col(text), F.lit(" \t\n\r")) != "", F.lit(False))


def rated_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Sentences with text and a class from 0 to 4."""
    return read_table(spark, root, "rated_sentences").where(has_text("sentence") & F.col("sentiment").between(0, 4))


def sentiment_model(spark: SparkSession, root: str) -> PipelineModel:
    """The saved model of the rated training sentences; trained if there is none."""
    words = RegexTokenizer(inputCol="sentence", outputCol="_words", pattern=r"[^\p{L}\p{N}]+")
    slots = HashingTF(inputCol="_words", outputCol="_slots", numFeatures=WORD_SLOTS, binary=True)
    weights = LogisticRegression(featuresCol="_slots", labelCol="sentiment", predictionCol="_class", probabilityCol="_shares",
                                 rawPredictionCol="_scores", family="multinomial", regParam=0.02, maxIter=60, standardization=False)
    train = rated_sentences(spark, root).where(F.col("split") == "train")
    folder = job_dir(spark, "sentiment_model", table_path(root, "rated_sentences"))
    return fit_or_load(Pipeline(stages=[words, slots, weights]), train, folder)


def classify_sentences(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``predicted``: the class, 0 to 4, of column ``sentence``."""
    return model.transform(rows).withColumn("predicted", F.col("_class").cast("int")).select(*rows.columns, "predicted")


def five_class_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Given and predicted class of every rated test sentence."""
    test = rated_sentences(spark, root).where(F.col("split") == "test").select("sentence_id", "sentiment", "sentence")
    return classify_sentences(sentiment_model(spark, root), test).drop("sentence")


def five_class_sentiment_report(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and confusion matrix of the sentiment model on the test sentences."""
    scored = five_class_sentiment(spark, root).select(F.col("sentiment").cast("string").alias("label"), F.col("predicted").cast("string"))
    classes = rated_sentences(spark, root).where(F.col("split") == "train").select(F.col("sentiment").cast("string")).distinct()
    return with_accuracy(confusion_report("five_class_sentiment", scored, classes))
