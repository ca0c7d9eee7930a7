"""Quality rules that learn from each host how far its documents can be trusted.

All steps are DataFrame functions.  Documents are measured, rule failures are
counted per host, each host's failure rate is drawn towards the rate of all
hosts by a beta prior fitted to them, and the host's standing decides how strict
the rules are for its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
LEAST_WORDS = 50
MOST_REPEATED = 0.5     # words in repeated three-word windows
MOST_SYMBOLS = 0.1      # a word
MOST_DUPLICATE_LINES = 0.3
TRUSTED_RATE, SUSPECT_RATE = 0.02, 0.5
TRUSTED_SLACK, SUSPECT_SLACK = 3.0, 0.5


def text_words(text: str | Column) -> Column:
    """The words of a text as an array; none for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows, given as sorted (hash, position), that occur twice or more."""
    same = lambda x, i: (F.get(windows, i)["hash"] == x["hash"])
    twice = F.filter(windows, lambda x, i: F.coalesce(same(x, i - 1), F.lit(False)) | F.coalesce(same(x, i + 1), F.lit(False)))
    places = F.sort_array(F.transform(twice, lambda x: x["at"]))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
    return F.aggregate(places, start, lambda done, at: F.struct(
        (at + 3).alias("end"), (done["words"] + at + 3 - F.greatest(at, done["end"])).alias("words")), lambda done: done["words"])


def measure(docs: DataFrame, prefix: str = "") -> DataFrame:
    """``docs`` with the counts that the rules use, their names after ``prefix``.

    Counted are words, their characters, symbols, lines with a word, such lines
    equal to an earlier one, and words in three-word windows found twice or more.
    """
    text = F.coalesce("text", F.lit(""))
    words, lines, hashes = (F.col(f"{prefix}{name}") for name in ("words", "lines", "windows"))
    hashed = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")))
    return (docs.withColumns({f"{prefix}words": text_words("text"),
                              f"{prefix}lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
                              f"{prefix}n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long")})
            .withColumn(f"{prefix}windows", F.when(F.size(words) >= 3, F.sort_array(hashed)).otherwise(F.array()))
            .withColumns({f"{prefix}n_words": F.size(words).cast("long"),
                          f"{prefix}word_chars": F.length(F.array_join(words, "")).cast("long"),
                          f"{prefix}n_lines": F.size(lines).cast("long"),
                          f"{prefix}n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
                          f"{prefix}n_repeat_words": _repeated_words(hashes).cast("long")})
            .drop(f"{prefix}words", f"{prefix}lines", f"{prefix}windows"))


def _broken(slack: Column, prefix: str = "") -> Column:
    """True when a document exceeds the limits on symbols or duplicate lines times ``slack``."""
    count = lambda name: F.col(f"{prefix}{name}")
    return ((count("n_symbols") > count("n_words") * MOST_SYMBOLS * slack)
            | (count("n_dup_lines") > count("n_lines") * MOST_DUPLICATE_LINES * slack))


def base_failed(prefix: str = "") -> Column:
    """True for texts that are too short or mostly repeat themselves, whatever their host."""
    words = F.col(f"{prefix}n_words")
    return (words < LEAST_WORDS) | (F.col(f"{prefix}n_repeat_words") > words * MOST_REPEATED)


def host_standings(measured: DataFrame, host: str) -> DataFrame:
    """A row per host: documents, failures, the shrunken failure rate, and the slack its documents get.

    The beta prior has the mean and variance of the failure rates of all hosts,
    each weighted by its documents; a host with few documents stays near the mean.
    """
    failed = base_failed() | _broken(F.lit(1.0))
    hosts = measured.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n_docs"), F.sum(failed.cast("long")).alias("n_failed"))
    rate, docs = F.col("n_failed") / F.col("n_docs"), F.sum("n_docs")
    moments = hosts.agg((F.sum("n_failed") / docs).alias("mean"), (F.sum(rate * F.col("n_failed")) / docs).alias("square")).first()
    mean, spread = moments["mean"] or 0.0, (moments["square"] or 0.0) - (moments["mean"] or 0.0) ** 2
    weight = min(max(mean * (1 - mean) / spread - 1, 1.0), 1e6) if spread > 1e-12 else 1e6
    shrunken = (F.col("n_failed") + weight * mean) / (F.col("n_docs") + weight)
    return hosts.withColumn("failure_rate", shrunken).withColumn(
        "slack", F.when(shrunken < TRUSTED_RATE, TRUSTED_SLACK).when(shrunken > SUSPECT_RATE, SUSPECT_SLACK).otherwise(1.0))


def assess_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measures and verdict of every document: a row per input row.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept``,
    ``host``, ``failure_rate`` and ``text_key`` (a hash of the text).  A null
    text has no words and fails.  Documents without a host form one host.  A
    text without symbols and duplicate lines never fails for its host's sake.
    """
    scratch = Scratch(docs.sparkSession, "host-quality")
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    measured = scratch.save(measure(docs.select("doc_id", "text", F.col(host).alias("host"))).withColumn("text_key", key).drop("text"))
    hosts = scratch.save(host_standings(measured, "host"))
    standing = hosts.select(F.col("host").alias("name"), "failure_rate", "slack")
    return measured.join(standing, F.col("host").eqNullSafe(F.col("name"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed().alias("base_failed"),
        (~base_failed() & ~_broken(F.col("slack"))).alias("kept"), "host", "failure_rate", "text_key")


def drop_low_quality(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that pass, unchanged.  Equal rows share one verdict."""
    passed = assess_documents(docs, host).where("kept").select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("host").alias("_host")).distinct()
    same = (docs["doc_id"].eqNullSafe(passed["_id"]) & docs[host].eqNullSafe(passed["_host"])
            & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == passed["_key"]))
    return docs.join(passed, same, "left_semi")
