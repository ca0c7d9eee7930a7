"""From raw documents to tokens: quality rules, near copies, repeated passages, source mix, encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.host_quality import drop_low_quality
from kestrel.llm.ngram_join import drop_near_copies
from kestrel.llm.queries import default_tokenizer
from kestrel.llm.repeated_spans import drop_repeated_spans
from kestrel.llm.scratch import Scratch
from kestrel.llm.source_mix import mix_sources
from kestrel.llm.token_codec import encode_texts
from kestrel.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that fail the rules of their host."""
    return drop_low_quality(docs)


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return drop_near_copies(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that occur earlier; ``n_chars`` follows the text."""
    return drop_repeated_spans(docs).select(docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mix_sources(docs)


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the token ids of every text."""
    return encode_texts(docs, default_tokenizer())


STAGES = [
    ("quality_rules", quality_rules),
    ("near_copies", near_copies),
    ("repeated_passages", repeated_passages),
    ("source_mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply every stage to the table ``documents``, each stored before the next begins."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        result = scratch.save(stage(spark, docs, root))
        if number:
            scratch.drop(docs)
        docs = result
    return docs
