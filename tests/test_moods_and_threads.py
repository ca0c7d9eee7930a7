"""Sentiment of sentences and posts, and conversations joined by replies."""

import os
import re
import tempfile
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from kestrel.plans import posts, sentiment
from kestrel.streaming.moods import post_mood_timeline
from tests import plain


def test_sentiment_beats_simple_guesses(spark, data_root):
    root = f"{data_root}/sf0.1"
    rows = sentiment.five_class_sentiment(spark, root).collect()
    given = plain.table(root, "rated_sentences")
    valid = given[(given.split == "test") & given.sentiment.between(0, 4) & [bool(x) and bool(x.strip(" \t\r\n")) for x in given.sentence]]
    assert {row.sentence_id: row.sentiment for row in rows} == dict(zip(valid.sentence_id, valid.sentiment)) and len(rows) == len(valid)
    right = sum(row.sentiment == row.predicted for row in rows)
    assert right > 1.5 * max(Counter(valid.sentiment).values())
    assert sum(abs(row.sentiment - row.predicted) for row in rows) < 0.75 * sum(abs(valid.sentiment - 2))
    report = sentiment.five_class_sentiment_report(spark, root).collect()
    assert len(report) == 25 and sum(row.n for row in report) == len(rows)
    assert {row.accuracy for row in report} == {right / len(rows)}


def test_sentences_of_posts_get_a_class(spark, data_root):
    root = f"{data_root}/sf0.001"
    rows = posts.post_sentence_sentiment(spark, root).collect()
    firsts = plain.first_deliveries(plain.table(root, "posts"))
    pieces = {i: [x.strip() for x in re.findall("[^.!?]*[.!?]+|[^.!?]+", text or "") if x.strip()] for i, text in zip(firsts.post_id, firsts.text)}
    assert {(row.post_id, row.sent_pos, row.sentence) for row in rows} == {(i, n, x) for i, found in pieces.items() for n, x in enumerate(found)}
    assert len({row.sentiment for row in rows}) > 2 and all(sentiment.CLASSES[row.sentiment] == row.sentiment_label for row in rows)


def test_mood_timeline_in_two_landings(spark, data_root):
    root, landing = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="landing-")
    spark.read.parquet(f"{root}/rated_sentences.parquet").write.parquet(f"{landing}/rated_sentences.parquet")
    feed = pd.read_parquet(f"{root}/posts.parquet", dtype_backend="pyarrow")
    os.makedirs(f"{landing}/posts.parquet")
    for i in (1, 0):  # the later half lands first
        feed.iloc[i::2].to_parquet(f"{landing}/posts.parquet/{i}.parquet", index=False)
        rows = post_mood_timeline(spark, landing).collect()
    firsts = plain.first_deliveries(plain.table(root, "posts"))
    longest = []
    for made, text in zip(firsts.created_at, firsts.text):
        if text and text.strip(" \t\r\n"):
            found = [x.strip() for x in re.findall("[^.!?]*[.!?]+|[^.!?]+", text) if x.strip()]
            longest.append((plain.micros(made) // 60_000_000, max(found, key=len)))
    classes = sentiment.classify_sentences(sentiment.sentiment_model(spark, landing), spark.createDataFrame(longest, "minute long, sentence string"))
    want = Counter((row.minute, row.predicted) for row in classes.collect())
    got = {(plain.micros(row.minute) // 60_000_000, i): n for row in rows for i, n in enumerate(row[2:]) if n}
    assert got == want and all(row.n_posts == sum(row[2:]) for row in rows)


def threads(links, counted):
    """Brute force: posts that links connect, by repeated merging."""
    group = {i: {i} for link in [*links, *((i, i) for i in counted)] for i in link}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for i in group[b]:
                group[i] = group[a]
    return {frozenset(found & counted) for found in group.values() if len(found & counted) > 1}


def test_threads_with_circles_and_missing_posts(spark):
    """Reply chains made up for this test."""
    links = [(i, i - 1) for i in range(11, 60)] + [(i, 7) for i in range(100, 130)] + [(200, 201), (201, 202), (202, 200), (203, 200), (199, 203), (300, 300), (301, 300), (400, 401), (401, 400)]
    roots = {row.post_id: row.thread for row in posts.thread_roots(spark.createDataFrame(links, "post_id long, reply_to long")).collect()}
    found = {}
    for post, root in roots.items():
        found.setdefault(root, set()).add(post)
    assert {frozenset(x) for x in found.values()} == threads(links, {i for link in links for i in link})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_threads_of_the_feed(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    firsts = plain.first_deliveries(plain.table(root, "posts"))
    facts = {i: (author, plain.micros(made)) for i, author, made in zip(firsts.post_id, firsts.author, firsts.created_at)}
    links = [(i, int(other)) for i, other in spark.read.parquet(f"{root}/posts.parquet").where("reply_to is not null").groupBy("post_id").agg(
        F.min_by("reply_to", "received_at")).collect()]
    want = {(min(x), len(x), len({facts[i][0] for i in x}), min(facts[i][1] for i in x), max(facts[i][1] for i in x)) for x in threads(links, set(facts))}
    got = [(*row[:3], plain.micros(row[3]), plain.micros(row[4])) for row in posts.post_threads(spark, root).collect()]
    assert set(got) == want and len(got) == len(want)
