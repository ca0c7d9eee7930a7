"""Text features: stop words, token filtering, lemmas, hashed counts, IDF, TF-IDF.

Token streams are kept in long form (one row per document and token
position), so dictionary lookups are broadcast hash joins and hashed counts
are one aggregation.  Arrays are rebuilt only where a job returns them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.hashing import hashed_slot
from kestrel.functions.text import is_letters, space_split, trim_ws
from kestrel.operators.common import dense_index

NUM_SLOTS = 1 << 20


def stop_word_list(stopwords: DataFrame, col: str = "word") -> DataFrame:
    """Distinct lower-cased, trimmed stop-word entries; empty lines dropped.

    A line holding two words joined by a tab stays one entry, so it matches no
    single token.
    """
    word = F.lower(trim_ws(F.col(col)))
    return stopwords.select(word.alias("word")).where(F.col("word") != "").distinct()


def lemma_table(lemmas: DataFrame) -> DataFrame:
    """One lemma per form: the smallest in binary order when a form has several."""
    return lemmas.groupBy("form").agg(F.min("lemma").alias("lemma"))


def explode_tokens(docs: DataFrame, keys: list[str], tokens: Column) -> DataFrame:
    """Long form ``keys..., pos, token`` of a token array (pos is 0-based)."""
    return docs.select(*keys, F.posexplode(tokens).alias("pos", "token"))


def is_candidate(token: Column) -> Column:
    """All letters, and more than 2 of them."""
    return is_letters(token) & (F.length(token) > 2)


def filter_tokens_long(tokens: DataFrame, stops: DataFrame) -> DataFrame:
    """Keep all-letter tokens longer than 2 whose lower case is no stop word,
    then lower-case them."""
    candidates = tokens.where(is_candidate(F.col("token")))
    candidates = candidates.withColumn("token", F.lower("token"))
    stops = stops.select(F.col("word").alias("token"))
    return candidates.join(stops, "token", "left_anti")


def lemmatize_long(tokens: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Replace tokens equal to a lemma-table form by the lemma."""
    table = lemma_table(lemmas).withColumnRenamed("form", "token")
    return (tokens.join(table, "token", "left")
            .withColumn("token", F.coalesce(F.col("lemma"), F.col("token")))
            .drop("lemma"))


def prepared_tokens_long(docs: DataFrame, keys: list[str], text: str,
                         stops: DataFrame, lemmas: DataFrame | None) -> DataFrame:
    """Clean word tokens of each document in long form (keys, pos, token)."""
    long = explode_tokens(docs, keys, space_split(text))
    long = filter_tokens_long(long, stops)
    if lemmas is not None:
        long = lemmatize_long(long, lemmas)
    return long


def regroup_tokens(docs: DataFrame, long: DataFrame, keys: list[str]) -> DataFrame:
    """Rebuild ordered token arrays per document; documents with no token get []."""
    markers = docs.select(*keys, F.lit(-1).alias("pos"), F.lit(None).cast("string").alias("token"))
    rows = long.select(*keys, "pos", "token").unionByName(markers)
    grouped = rows.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.when(F.col("pos") >= 0, F.struct("pos", "token"))))
        .alias("_items"))
    return grouped.select(*keys, F.transform("_items", lambda x: x["token"]).alias("tokens"))


def hashed_counts(long: DataFrame, keys: list[str], num_slots: int = NUM_SLOTS,
                  token: str = "token") -> DataFrame:
    """Term counts per document and hashed slot; colliding tokens add.

    The slot is computed per token occurrence so the counts need a single
    aggregation (combined map-side before the shuffle).
    """
    return (long.select(*keys, hashed_slot(token, num_slots).alias("slot"))
            .groupBy(*keys, "slot").agg(F.count(F.lit(1)).cast("double").alias("count")))


def fit_idf(counts: DataFrame, docs: DataFrame, doc_key: list[str]) -> DataFrame:
    """``slot, df, idf`` with ``idf = ln((N+1)/(df+1))``.

    ``docs`` lists every document the IDF is fitted on, including those with
    no terms, so N counts empty documents too.
    """
    n_docs = docs.select(*doc_key).distinct().agg(F.count(F.lit(1)).alias("_N"))
    df_counts = (counts.where(F.col("count") > 0)
                 .join(docs.select(*doc_key).distinct(), doc_key, "left_semi")
                 .groupBy("slot").agg(F.count(F.lit(1)).alias("df")))
    return (df_counts.crossJoin(F.broadcast(n_docs))
            .select("slot", "df",
                    F.log((F.col("_N") + 1) / (F.col("df") + 1)).alias("idf")))


def apply_idf(counts: DataFrame, idf: DataFrame) -> DataFrame:
    """``weight = count * idf``; slots without IDF are dropped (weight 0).

    The IDF table has at most one row per slot, so its size is bounded by the
    number of slots and it is broadcast.
    """
    return (counts.join(F.broadcast(idf.select("slot", "idf")), "slot")
            .withColumn("weight", F.col("count") * F.col("idf")))


def l2_normalize(weights: DataFrame, keys: list[str], value: str = "weight") -> DataFrame:
    """Add ``norm_weight`` scaling each document's vector to unit length.

    Zero weights are left out, so an all-zero document has no rows.
    """
    nonzero = weights.where(F.col(value) != 0)
    norms = nonzero.groupBy(*keys).agg(F.sqrt(F.sum(F.col(value) * F.col(value))).alias("_norm"))
    return (nonzero.join(norms, keys)
            .withColumn("norm_weight", F.col(value) / F.col("_norm")).drop("_norm"))


def term_frequencies(long: DataFrame, keys: list[str]) -> DataFrame:
    """Occurrences of each (unhashed) term per document."""
    return long.groupBy(*keys, "token").agg(F.count(F.lit(1)).alias("tf"))


def rank_labels(labels: DataFrame, col: str = "label_name") -> DataFrame:
    """Distinct labels numbered 0, 1, ... in binary string order (as doubles)."""
    distinct = labels.select(col).where(F.col(col).isNotNull()).distinct()
    return dense_index(distinct, [col], name="_i").select(col, F.col("_i").cast("double").alias("label"))
