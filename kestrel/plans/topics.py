"""What the message corpus is about: topics learned from its words alone."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.vectors import sparse_vector
from kestrel.operators.common import dense_index
from kestrel.plans.articles import lemmatize_tokens
from kestrel.session import cut_lineage

TOPIC_WORDS = 10


def article_topics(spark: SparkSession, root: str, k: int = 3, seed: int = 11) -> DataFrame:
    """Main topic of every article, its share, and the topic's ten heaviest words.

    Topics come from expectation maximisation over the word counts of all
    articles; groups are not used.  All words count: they are numbered by Spark,
    and the driver holds ``k`` weights for each distinct one.  An article without
    words has nulls.
    """
    articles = cut_lineage(lemmatize_tokens(spark, root).select("path", "tokens"))
    counts = (articles.select("path", F.explode("tokens").alias("word"))
              .groupBy("path", "word").agg(F.count(F.lit(1)).cast("double").alias("n")))
    words = cut_lineage(dense_index(counts.select("word").distinct(), ["word"], "word_id")
                        .withColumn("word_id", F.col("word_id").cast("int")))
    size = words.count()
    if size == 0:
        return articles.selectExpr("path", "int(null) topic", "double(null) share", "array<string>(null) words")
    rows = (counts.join(words, "word").groupBy("path")
            .agg(F.sort_array(F.collect_list(F.struct("word_id", "n"))).alias("_w"))
            .select("path", sparse_vector(size, "_w.word_id", "_w.n").alias("features")))
    rows = cut_lineage(rows)
    model = LDA(k=k, optimizer="em", maxIter=50, seed=seed).fit(rows)

    heaviest = (model.describeTopics(TOPIC_WORDS).select("topic", F.posexplode("termIndices").alias("place", "word_id"))
                .join(words, "word_id").groupBy("topic")
                .agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("_w"))
                .select("topic", F.col("_w.word").alias("words")))
    shares = model.transform(rows).select("path", vector_to_array("topicDistribution").alias("_shares"))
    main = shares.select("path", F.array_max("_shares").alias("share"),
                         (F.array_position("_shares", F.array_max("_shares")) - 1).cast("int").alias("topic"))
    return (articles.select("path").join(main.join(F.broadcast(heaviest), "topic"), "path", "left")
            .select("path", "topic", "share", "words"))
