import math

import pytest
from pyspark.sql import functions as F

from kestrel.functions.hashing import java_string_hash
from kestrel.plans import mail
from tests import plain


def test_java_hash_matches_plain(spark):
    # Made-up tokens covering ASCII, accents, emoji (surrogate pairs) and the empty string.
    words = ["abc", "héllo", "a😀b", "", "zz" * 40, "#Tag!", "Ωmega"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = dict(df.select("w", java_string_hash("w").alias("h")).collect())
    assert got == {w: plain.java_hash(w) for w in words}


def _article_features(root):
    stops, lemmas = plain.stop_list(root), plain.lemma_map(root)
    arts = plain.table(root, "articles")
    counts = {p: plain.hashed_counts(plain.clean_tokens(t, stops, lemmas)) for p, t in zip(arts.path, arts.text)}
    train = [p for p in arts.path if p.startswith("train/")]
    idf = plain.idf([counts[p] for p in train])
    return arts, counts, train, idf


def _review_text(line: str) -> str:
    stripped = plain.java_ws_rstrip(line)
    if len(stripped) >= 2 and stripped[-2] == "\t" and stripped[-1].isdigit() and stripped[-1] in "0123456789":
        return stripped[:-2]
    return stripped


def _sentences(text: str) -> list[str]:
    import re
    pieces = re.findall(r"[^.!?]*[.!?]+|[^.!?]+", text)
    return [s for s in (plain.java_ws_strip(p) for p in pieces) if s]


def test_mail_tokens_and_union(spark, sf001):
    mail_df = plain.table(sf001, "mail_lines")
    want = {(p, n): l.rstrip(" ").split(" ") for p, n, l in zip(mail_df.path, mail_df.line_no, mail_df.line)}
    got = {(r.path, r.line_no): list(r.tokens) for r in mail.token_split(spark, sf001).collect()}
    assert got == want
    union = mail.spam_ham_union(spark, sf001).collect()
    want = sorted((p, n, 1.0 if p.startswith("spam/") else 0.0) for p, n in zip(mail_df.path, mail_df.line_no)
                  if p.startswith(("spam/", "ham/")))
    assert sorted((r.path, r.line_no, r.label) for r in union) == want


def test_spam_filter_learns(spark, sf001):
    rows = mail.spam_filter_training(spark, sf001).collect()
    acc = sum(r.prediction == r.label for r in rows) / len(rows)
    majority = max(sum(r.label == 1 for r in rows), sum(r.label == 0 for r in rows)) / len(rows)
    assert acc > majority
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
