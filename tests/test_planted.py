"""Small inputs built by the tests, each with a known answer."""

import datetime
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kestrel.functions.text import counted, space_tokens
from kestrel.operators import hashtags, recommend
from kestrel.streaming.points import update_centres


def test_two_taste_ratings(spark):
    rows = []
    for u in range(40):
        for i in range(20):
            liked = (u < 20) == (i < 10)
            if (u * 7 + i * 3) % 5:
                rows.append((u, i, 5.0 if liked else 1.0, u * 100 + i))
    train = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")
    held = [(u, i, 5.0 if (u < 20) == (i < 10) else 1.0) for u in range(40) for i in range(20)
            if not (u * 7 + i * 3) % 5]
    test = spark.createDataFrame(held, "user_id long, item_id long, rating double")
    model = recommend.fit_als(train, rank=4, max_iter=15, reg=0.05)
    rmse = recommend.rmse(recommend.predict_pairs(model, test)).first()["rmse"]
    mean = sum(r[2] for r in rows) / len(rows)
    baseline = math.sqrt(sum((r[2] - mean) ** 2 for r in held) / len(held))
    assert rmse < baseline / 2
    catalogue = spark.range(20).select(F.col("id").alias("item_id"))
    recs = recommend.recommend_unseen(model, train.select("user_id").distinct(),
                                      train.select("user_id", "item_id"), 3, catalogue).collect()
    seen = {(r[0], r[1]) for r in rows}
    assert recs and all((r.user_id, r.item_id) not in seen for r in recs)


def test_kmeans_follows_blobs(spark):
    rng = np.random.default_rng(3)
    truth = np.array([[10.0, 10, 0], [-10, 5, 5], [0, -10, 10]])
    state = [(i, [float(x) for x in truth[i] + rng.normal(0, 3, 3)], 0.0) for i in range(3)]
    decay = 0.5 ** 0.1
    sums, weights = np.zeros((3, 3)), np.zeros(3)
    for b in range(5):
        centres = truth + b * 0.5
        pts = [(f"p{b}", n, b, [float(x) for x in centres[n % 3] + rng.normal(0, 0.5, 3)]) for n in range(90)]
        df = spark.createDataFrame(pts, "path string, line_no long, batch int, features array<double>")
        state = update_centres(df, state, decay)
        for c in range(3):
            members = np.array([p[3] for p in pts if p[1] % 3 == c])
            sums[c] = sums[c] * decay + members.sum(axis=0)
            weights[c] = weights[c] * decay + len(members)
    for i, centre, weight in state:
        assert math.isclose(weight, weights[i], rel_tol=1e-12)
        assert np.allclose(centre, sums[i] / weights[i], rtol=1e-9)


def test_words_are_counted_in_their_row(spark):
    rows = spark.createDataFrame([(1, ["b", "a", "b", "", "b"]), (2, []), (3, ["x"])], "id int, words array<string>")
    found = {row.id: [tuple(x) for x in row.terms] for row in rows.select("id", counted("words").alias("terms")).collect()}
    assert found == {1: [("", 1), ("a", 1), ("b", 3)], 2: [], 3: [("x", 1)]}


def test_awkward_tokens(spark):
    # Made-up post texts with odd spacing, case, accents and bare hashes.
    rows = [(1, "#Tag  #tag! # ## #a#b Café"), (2, " lead  trail  "), (3, "")]
    df = spark.createDataFrame(rows, "post_id long, text string")
    tags = [r.tag for r in hashtags.extract_hashtags(df, ["post_id"]).orderBy("post_id", "pos").collect()]
    assert tags == ["#Tag", "#tag!", "#", "##", "#a#b"]
    toks = {r.post_id: list(r.t) for r in df.select("post_id", space_tokens("text").alias("t")).collect()}
    assert toks == {1: ["#Tag", "", "#tag!", "#", "##", "#a#b", "Café"], 2: ["", "lead", "", "trail"], 3: [""]}


def test_window_edges(spark):
    base = datetime.datetime(2026, 3, 14, 0, 1, 0)
    rows = [(1, base, "#x"), (2, base + datetime.timedelta(seconds=59, microseconds=999999), "#x"),
            (3, base + datetime.timedelta(seconds=60), "#x"), (4, base - datetime.timedelta(seconds=1), "#y")]
    df = spark.createDataFrame(rows, "post_id long, created_at timestamp, text string")
    df = df.withColumn("received_at", F.col("created_at"))
    panes = hashtags.pane_counts(hashtags.tag_rows(df), "created_at", 2)
    counts = {(r.window_start, r.tag): r.n for r in hashtags.windows_from_panes(panes, 60, 2).collect()}
    assert counts[(base, "#x")] == 2
    assert counts[(base + datetime.timedelta(seconds=2), "#x")] == 2
    assert (base, "#y") not in counts and counts[(base - datetime.timedelta(seconds=2), "#y")] == 1
    assert sum(1 for (w, t) in counts if t == "#y") == 30


def _unpartitioned_windows(node) -> list[str]:
    """Window operators without partition keys anywhere in a physical plan."""
    found = []
    # Windows over one row per range partition (running offsets) are bounded.
    if (node.nodeName() == "Window" and node.partitionSpec().isEmpty()
            and "_rk_pid" not in node.orderSpec().toString()):
        found.append(node.toString())
    children = node.children()
    for i in range(children.size()):
        found += _unpartitioned_windows(children.apply(i))
    return found
