"""Batch jobs over the post feed: hashtags, keyword filters, TF-IDF of posts,
word embeddings, sentence sentiment and reply threads.

Posts can be delivered more than once; "each post once" means its first
delivery (earliest ``received_at``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.hashing import hashed_slot
from kestrel.functions.text import counted, sentences, space_split, space_tokens
from kestrel.functions.vectors import dot, norm
from kestrel.operators import hashtags as tags_ops
from kestrel.operators.persist import materialize
from kestrel.operators.text import NUM_SLOTS
from kestrel.operators.word_vectors import learn_word_vectors
from kestrel.plans.sentiment import CLASSES, classify_sentences, sentiment_model
from kestrel.session import cut_lineage, job_dir, path_exists
from kestrel.tables import read_table, table_path

DEFAULT_KEYWORDS = ("boufuzi", "#naika")


def posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posts")


def hashtag_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Every hashtag occurrence of every post row, exactly as written."""
    return tags_ops.extract_hashtags(posts(spark, root)).select(
        "post_id", "received_at", "created_at", "pos", "tag")


def top_hashtags(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    firsts = tags_ops.first_deliveries(posts(spark, root).select("post_id", "received_at", "text"))
    return tags_ops.top_tags(tags_ops.tag_rows(firsts.withColumn("created_at", F.col("received_at"))), k)


def keyword_post_filter(spark: SparkSession, root: str,
                        keywords: tuple[str, ...] = DEFAULT_KEYWORDS) -> DataFrame:
    """Post rows holding a keyword as a whole space-separated piece (any case)."""
    return (posts(spark, root).where(tags_ops.keyword_match("text", keywords))
            .select("post_id", "created_at", "received_at", "author", "text"))


def _documents(spark: SparkSession, root: str) -> DataFrame:
    firsts = tags_ops.first_deliveries(posts(spark, root).select("post_id", "received_at", "text"))
    return firsts.where(F.col("text").isNotNull()).select("post_id", "text")


def post_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """``post_id, slot, tf, idf, weight`` over raw space-split tokens."""
    docs = _documents(spark, root)
    slots = F.transform(space_tokens("text"), lambda token: hashed_slot(token, NUM_SLOTS))
    tf = (docs.select("post_id", counted(slots).alias("_terms")).select("post_id", F.explode("_terms").alias("_t"))
          .select("post_id", F.col("_t.item").alias("slot"), F.col("_t.n").cast("double").alias("tf")))
    n_docs = docs.agg(F.count(F.lit(1)).alias("_N"))
    idf = (tf.groupBy("slot").agg(F.count(F.lit(1)).alias("_df")).crossJoin(F.broadcast(n_docs))
           .select("slot", F.log((F.col("_N") + 1) / (F.col("_df") + 1)).alias("idf")))
    # one IDF row per slot: its size is bounded by the number of slots
    return (tf.join(F.broadcast(idf), "slot")
            .select("post_id", "slot", "tf", "idf", (F.col("tf") * F.col("idf")).alias("weight")))


def post_tfidf_features(spark: SparkSession, root: str) -> DataFrame:
    """Hashed TF and TF-IDF of every distinct post, saved as two feature sets."""
    folder = job_dir(spark, "post_tfidf", table_path(root, "posts"))
    if not path_exists(spark, f"{folder}/tfidf/_SUCCESS"):
        feats = post_tfidf(spark, root)
        feats.select("post_id", "slot", "tf").write.mode("overwrite").parquet(f"{folder}/tf")
        feats.write.mode("overwrite").parquet(f"{folder}/tfidf")
    return spark.read.parquet(f"{folder}/tfidf")


def _word_corpus(spark: SparkSession, root: str) -> DataFrame:
    docs = _documents(spark, root)
    return docs.select(F.filter(space_split("text"), lambda t: t != "").alias("words"))


def word_vectors(spark: SparkSession, root: str, min_count: int = 5, size: int = 100, seed: int = 11) -> DataFrame:
    """A 100-dimensional vector for every word seen at least five times, learned once and saved."""
    folder = job_dir(spark, "word_vectors", table_path(root, "posts"), min_count, size, seed)
    return materialize(spark, f"{folder}/vectors", lambda: learn_word_vectors(_word_corpus(spark, root), min_count, size, seed))


def word_synonyms(spark: SparkSession, root: str, word: str | None = None, k: int = 40) -> DataFrame:
    """The ``k`` words closest by cosine to ``word`` (default: the most frequent word)."""
    vectors = word_vectors(spark, root)
    if word is None:
        counts = (_word_corpus(spark, root).select(F.explode("words").alias("word"))
                  .groupBy("word").count())
        word = counts.orderBy(F.col("count").desc(), "word").first()["word"]
    query = vectors.where(F.col("word") == word).select(F.col("vector").alias("_q"))
    sims = (vectors.where(F.col("word") != word).crossJoin(F.broadcast(query.limit(1)))
            .select("word", (dot("vector", "_q") / (norm("vector") * norm("_q"))).alias("similarity")))
    best = sims.orderBy(F.col("similarity").desc(), "word").limit(k)
    order = Window.orderBy(F.col("similarity").desc(), "word")
    return best.select(F.row_number().over(order).cast("int").alias("rank"), "word", "similarity")


def post_sentence_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Five-class sentiment of each sentence of each post, by the model of rated sentences."""
    split = _documents(spark, root).select("post_id", F.posexplode(sentences("text")).alias("sent_pos", "sentence"))
    scored = classify_sentences(sentiment_model(spark, root), split)
    names = F.array(*[F.lit(name) for name in CLASSES])
    return scored.select("post_id", F.col("sent_pos").cast("int"), "sentence", F.col("predicted").alias("sentiment"),
                         F.element_at(names, F.col("predicted") + 1).alias("sentiment_label"))


def thread_roots(links: DataFrame) -> DataFrame:
    """``post_id, thread`` of posts and the posts they reply to, from ``links(post_id, reply_to)``.

    Every post replies to one other at most, so following replies ends in a first
    post or goes round in a circle.  Each pass doubles the steps that are followed;
    chains of n replies take log2(n) passes.  ``thread`` is the smallest id among the
    first post or the circle.
    """
    ends = links.select("reply_to").distinct().join(links.select(F.col("post_id").alias("reply_to")), "reply_to", "left_anti")
    steps = cut_lineage(links.select("post_id", F.col("reply_to").alias("at"), F.least("post_id", "reply_to").alias("least"))
                        .union(ends.select("reply_to", "reply_to", "reply_to")))
    size, followed = steps.count(), 1
    while True:
        ahead = steps.select(F.col("post_id").alias("at"), F.col("at").alias("next"), F.col("least").alias("least_next"))
        moved = steps.join(ahead, "at").select("post_id", F.col("next").alias("at"), F.least("least", "least_next").alias("least"), "next", F.col("at").alias("was"))
        moved, followed = cut_lineage(moved), 2 * followed
        steps = moved.select("post_id", "at", "least")
        if followed > size or not moved.where("next != was").limit(1).count():
            break
    # A circle's smallest id is what its own posts have met.
    met = steps.select(F.col("post_id").alias("at"), F.col("least").alias("thread"))
    return steps.join(met, "at").select("post_id", "thread")


def post_threads(spark: SparkSession, root: str) -> DataFrame:
    """Size, authors and duration of every conversation: posts joined by replies.

    A post that others reply to but that is missing joins them without being counted.
    """
    firsts = tags_ops.first_deliveries(posts(spark, root).select("post_id", "received_at", "created_at", "author", "reply_to"))
    firsts = cut_lineage(firsts.drop("received_at"))
    roots = thread_roots(firsts.where("reply_to is not null").select("post_id", "reply_to"))
    # Distinct authors are counted in two steps, so that a huge thread spreads over tasks.
    by_author = firsts.join(roots, "post_id").groupBy("thread", "author").agg(
        F.count("*").alias("n"), F.min("post_id").alias("first"), F.min("created_at").alias("began"), F.max("created_at").alias("ended"))
    return by_author.groupBy("thread").agg(
        F.min("first").alias("thread_id"), F.sum("n").alias("n_posts"), F.count("*").alias("n_authors"),
        F.min("began").alias("started_at"), F.max("ended").alias("last_at")).where("n_posts > 1").drop("thread")


def post_language_share(spark: SparkSession, root: str, window: str = "10 minutes") -> DataFrame:
    """Share of posts per declared language in tumbling event-time windows.

    Each post counts once (first delivery); language codes are lower-cased
    so case variants fold together, and a missing code counts as "unknown".
    """
    firsts = tags_ops.first_deliveries(posts(spark, root).select("post_id", "created_at", "received_at", "lang"))
    lang = F.coalesce(F.lower(F.trim(F.col("lang"))), F.lit("unknown"))
    counts = (firsts.groupBy(F.window("created_at", window).alias("w"), lang.alias("lang"))
              .agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy("w").agg(F.sum("n").alias("_total"))
    return (counts.join(totals, "w")
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "lang", "n",
                    (F.col("n") / F.col("_total")).alias("share")))
