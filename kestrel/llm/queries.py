"""Corpus jobs over a tables root: one function per job, taking ``(spark, tables_root)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.host_quality import assess_documents
from kestrel.llm.language_id import identify_languages
from kestrel.llm.license_scan import find_licenses
from kestrel.llm.ngram_join import ngram_classes
from kestrel.llm.repeated_spans import drop_repeated_spans
from kestrel.llm.scratch import Scratch
from kestrel.llm.source_mix import draw_copies
from kestrel.llm.token_codec import decode_ids, encode_texts
from kestrel.llm.token_counts import count_tokens
from kestrel.llm.vector_links import vector_classes
from kestrel.llm.web_archive import read_archive, write_archive
from kestrel.tables import read_table


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_copy_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class of near-equal documents of every document."""
    return ngram_classes(read_table(spark, root, "documents")).select("doc_id", "n_shingles", "component_id", "kept")


def host_quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text measures and quality verdict of every document."""
    return assess_documents(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failure_rate")


def repeated_span_removal(spark: SparkSession, root: str) -> DataFrame:
    """How many words each document loses to earlier ones, and the digest of what stays."""
    kept = drop_repeated_spans(read_table(spark, root, "documents"))
    spaced = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(spaced, 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text they spell."""
    encoded = encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), default_tokenizer())
    sized = encoded.select("doc_id", F.expr("length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return decode_ids(sized, default_tokenizer()).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def source_mix_shares(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from every document, beside its source's size and target."""
    return draw_copies(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices found in the documents."""
    return find_licenses(read_table(spark, root, "documents"))


def embedding_classes(spark: SparkSession, root: str) -> DataFrame:
    """Links and class of every embedding."""
    return vector_classes(read_table(spark, root, "embeddings"))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to a web archive in the shared work folder, list its records and delete it."""
    scratch = Scratch(spark, "page-archive")
    write_archive(read_table(spark, root, "pages"), scratch.folder("archive"))
    records = scratch.save(read_archive(spark, scratch.folder("archive")))
    scratch.drop_folder("archive")
    return records


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(read_table(spark, root, "documents"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Length of every document in bytes and tokens."""
    return count_tokens(read_table(spark, root, "documents"), default_tokenizer())
