import json
import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from kestrel.operators import recommend
from kestrel.plans import ratings
from tests import plain


def _clean(root):
    raw = plain.table(root, "ratings")
    known = set(plain.table(root, "movies").item_id)
    best = {}
    for u, i, r, ts in raw[["user_id", "item_id", "rating", "ts"]].itertuples(index=False):
        if r is None or ts is None or math.isnan(r) or (isinstance(ts, float) and math.isnan(ts)):
            continue
        if not (0.5 <= r <= 5) or r * 2 != math.floor(r * 2) or i not in known:
            continue
        key = (int(u), int(i))
        if key not in best or (int(ts), r) > best[key]:
            best[key] = (int(ts), r)
    return {k: (r, ts) for k, (ts, r) in best.items()}


def _feed(root):
    feed = plain.table(root, "rating_feed")
    ws = " \t\n\x0b\f\r"
    out = {}
    for sid, u, m, r, ts, title in feed[["submission_id", "user_id", "movie_id", "rating", "time_stamp",
                                         "movie_title"]].itertuples(index=False):
        u2, m2, r2 = [(x.strip(ws) if isinstance(x, str) else None) for x in (u, m, r)]
        if not u2 or not re.fullmatch(r"[0-9]+", u2) or int(u2) >= 1 << 63:
            continue
        if not m2 or not re.fullmatch(r"[0-9]+", m2) or int(m2) >= 1 << 63:
            continue
        if not r2 or not re.fullmatch(r"[0-9]+(\.[0-9]*)?|\.[0-9]+", r2) or not 0 <= float(r2) <= 5:
            continue
        t2 = ts.strip(ws) if isinstance(ts, str) else None
        t = int(t2) if t2 and re.fullmatch(r"[+-]?[0-9]+", t2) else None
        out[int(sid)] = (int(u2), int(m2), float(r2), t, title)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_and_feed(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    want = _clean(root)
    got = {(r.user_id, r.item_id): (r.rating, r.ts) for r in ratings.ratings_clean(spark, root).collect()}
    assert got == want
    feed = _feed(root)
    got = {r.submission_id: (r.user_id, r.item_id, r.rating, r.ts, r.title)
           for r in ratings.rating_feed_parse(spark, root).collect()}
    assert got == feed
    pos = {r.submission_id for r in ratings.personal_positive_ratings(spark, root).collect()}
    assert pos == {s for s, v in feed.items() if v[2] > 0}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_summary_splits_training(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    raw = plain.table(root, "ratings")
    s = ratings.rating_summary(spark, root).first()
    assert (s.n_ratings, s.n_users, s.n_items) == (len(raw), raw.user_id.nunique(), raw.item_id.nunique())
    splits = Counter()
    for ts in raw.ts.dropna():
        d = int(ts) % 10
        splits["train" if d <= 5 else "validation" if d <= 7 else "test"] += 1
    assert {r.split: r.n for r in ratings.rating_split_counts(spark, root).collect()} == dict(splits)
    clean = _clean(root)
    feed = _feed(root)
    want = Counter([(u, i, r, "history") for (u, i), (r, ts) in clean.items() if ts % 10 <= 5])
    want += Counter([(v[0], v[1], v[2], "personal") for v in feed.values() if v[2] > 0])
    got = Counter((r.user_id, r.item_id, r.rating, r.source)
                  for r in ratings.training_with_personal_ratings(spark, root).collect())
    assert got == want


def _rated(root):
    raw = plain.table(root, "ratings")
    pairs = {(int(u), int(i)) for u, i in zip(raw.user_id, raw.item_id)}
    pairs |= {(v[0], v[1]) for v in _feed(root).values()}
    return pairs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_candidates_and_popular(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    users = {v[0] for v in _feed(root).values()}
    items = sorted(set(plain.table(root, "movies").item_id))
    rated = _rated(root)
    want = {(u, i) for u in users for i in items if (u, i) not in rated}
    got = {(r.user_id, r.item_id) for r in ratings.unrated_candidates(spark, root).collect()}
    assert got == want
    likes = defaultdict(set)
    for (u, i), (r, ts) in _clean(root).items():
        if r >= 4:
            likes[i].add(u)
    titles = dict(zip(plain.table(root, "movies").item_id, plain.table(root, "movies").title))
    ranked = sorted(items, key=lambda i: (-len(likes[i]), i))
    want = {}
    for u in users:
        picks = [i for i in ranked if (u, i) not in rated][:50]
        for r, i in enumerate(picks, 1):
            want[(u, r)] = (i, titles[i], len(likes[i]))
    got = {(r.user_id, r.rank): (r.item_id, r.title, r.score)
           for r in ratings.popular_unseen_top_items(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upsert(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    base = {k: (r, ts, "base") for k, (r, ts) in _clean(root).items()}
    known = set(plain.table(root, "movies").item_id)
    updates = {}
    for sid, (u, i, r, ts, _) in _feed(root).items():
        if ts is None or not (0.5 <= r <= 5) or r * 2 != math.floor(r * 2) or i not in known:
            continue
        if (u, i) not in updates or (ts, sid) > updates[(u, i)][0]:
            updates[(u, i)] = ((ts, sid), r)
    merged = dict(base)
    for k, ((ts, _), r) in updates.items():
        if k not in merged or ts >= merged[k][1]:
            merged[k] = (r, ts, "update")
    got = {(r.user_id, r.item_id): (r.rating, r.ts, r.source) for r in ratings.ratings_upsert(spark, root).collect()}
    assert got == merged


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_log(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    table, feed, want = dict(_clean(root)), _feed(root), {}
    known = set(plain.table(root, "movies").item_id)
    for sid in sorted(map(int, plain.table(root, "rating_feed").submission_id)):
        u, i, r, ts, _ = feed.get(sid, (None,) * 5)
        if ts is None or not (0.5 <= r <= 5) or r * 2 != math.floor(r * 2) or i not in known:
            want[sid] = ("rejected", None, None, None, None)
            continue
        old = table.get((u, i))
        action = "inserted" if old is None else "updated" if ts >= old[1] else "stale"
        if action != "stale":
            table[u, i] = r, ts
        want[sid] = (action, u, i, old and old[0], table[u, i][0])
    assert {row[0]: tuple(row[1:]) for row in ratings.rating_merge_log(spark, root).collect()} == want
    assert {(r.user_id, r.item_id): (r.rating, r.ts) for r in ratings.ratings_upsert(spark, root).collect()} == table


def _land(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


FEED = "submission_id long, user_id string, movie_id string, rating string, time_stamp string, movie_title string"


def test_merges_of_earlier_feeds_stay(spark, tmp_path):
    root = str(tmp_path)
    _land(spark, root, "movies", [(i, f"Film {i}", "") for i in (1, 2, 3)], "item_id long, title string, genres string")
    _land(spark, root, "ratings", [(7, 1, 3.0, 10)], "user_id long, item_id long, rating double, ts long")
    first, second = [(1, "7", "2", "4", "20", ""), (2, "x", "2", "4", "20", "")], [(3, "7", "3", "5", "30", ""), (4, "7", "1", "1", "9", "")]
    merged = {(1, 3.0, "base"), (2, 4.0, "update"), (3, 5.0, "update")}
    for rows, want in ((first, merged - {(3, 5.0, "update")}), (second, merged), (second, merged), (first, merged)):
        _land(spark, root, "rating_feed", rows, FEED)
        assert {(r.item_id, r.rating, r.source) for r in ratings.ratings_upsert(spark, root).collect()} == want
    log = {r.submission_id: r.action for r in ratings.rating_merge_log(spark, root).collect()}
    assert log == {1: "inserted", 2: "rejected", 3: "inserted", 4: "stale"}


def test_ids_over_32_bits_are_recommended(spark):
    big = 2 ** 40
    rows = [(big + u, big * 2 + i, float(1 + (u * i) % 5)) for u in range(6) for i in range(6) if (u + i) % 3]
    data = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    model = recommend.fit_als(data, rank=2, max_iter=3, reg=0.1)
    assert {(r.user_id, r.item_id) for r in recommend.predict_pairs(model, data).collect()} == {row[:2] for row in rows}
    users = spark.createDataFrame([(big,), (5,), (big * 9,), (None,)], "user_id long")
    found = recommend.recommend_unseen(model, users, data, 5, data.select("item_id").distinct()).collect()
    assert {(r.user_id, r.item_id) for r in found} == {(big, big * 2 + i) for i in (0, 3)}


def test_json_export(spark, sf001):
    raw = plain.table(sf001, "ratings")
    titles = dict(zip(plain.table(sf001, "movies").item_id, plain.table(sf001, "movies").title))
    want = Counter()
    for u, i, r, ts in raw[["user_id", "item_id", "rating", "ts"]].itertuples(index=False):
        if r is None or math.isnan(r) or ts is None or math.isnan(ts):
            continue
        want[(int(u), int(i), int(ts), json.dumps({"UserId": str(int(u)), "MovieId": str(int(i)), "Rating": repr(float(r)),
                                                   "TimeStamp": str(int(ts)), "MovieTitle": titles.get(i, "")}, sort_keys=True))] += 1
    got = Counter((r.user_id, r.item_id, r.ts, json.dumps(json.loads(r.json), sort_keys=True))
                  for r in ratings.ratings_json_export(spark, sf001).collect())
    assert got == want


def _split(clean):
    parts = defaultdict(dict)
    for k, (r, ts) in clean.items():
        d = ts % 10
        parts["train" if d <= 5 else "validation" if d <= 7 else "test"][k] = r
    return parts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_item_mean_error_and_baseline(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    parts = _split(_clean(root))
    by_item = defaultdict(list)
    for (u, i), r in parts["train"].items():
        by_item[i].append(r)
    errs = [(r - sum(by_item[i]) / len(by_item[i])) ** 2 for (u, i), r in parts["test"].items() if i in by_item]
    got = ratings.rating_error_item_mean(spark, root).first()
    assert got.n_total == len(parts["test"]) and got.n_scored == len(errs)
    assert math.isclose(got.mse, sum(errs) / len(errs), rel_tol=1e-9)
    fit = list(parts["train"].values()) + list(parts["validation"].values())
    mean = sum(fit) / len(fit)
    base = math.sqrt(sum((r - mean) ** 2 for r in parts["test"].values()) / len(parts["test"]))
    got = ratings.mean_baseline_improvement(spark, root, model_rmse=1.0).first()
    assert math.isclose(got.mean, mean, rel_tol=1e-9) and math.isclose(got.baseline_rmse, base, rel_tol=1e-9)
    assert math.isclose(got.improvement_pct, (base - 1.0) / base * 100, rel_tol=1e-9)


def _star_rows(root):
    clean = _clean(root)
    sums, cnts = defaultdict(float), Counter()
    for (u, i), (r, ts) in clean.items():
        sums[i] += r
        cnts[i] += 1
    rows = []
    for (u, i), (r, ts) in clean.items():
        label = math.floor(r + 0.5)
        pred = math.floor(sums[i] / cnts[i] + 0.5)
        rows.append((label, pred, sums[i] / cnts[i], r))
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_star_classes_and_auc(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    rows = _star_rows(root)
    conf = Counter((l, p) for l, p, _, _ in rows)
    got = {(r.label, r.prediction): r.n for r in ratings.rating_class_confusion(spark, root).collect()}
    assert got == {(a, b): conf.get((a, b), 0) for a in range(1, 6) for b in range(1, 6)}
    acc = ratings.rating_class_accuracy(spark, root).first()
    assert acc.n == len(rows) and math.isclose(acc.accuracy, sum(l == p for l, p, _, _ in rows) / len(rows))
    rates = {r.label: (r.tpr, r.fpr) for r in ratings.rating_class_rates(spark, root).collect()}
    for c in range(1, 6):
        tp = sum(l == c and p == c for l, p, _, _ in rows)
        fn = sum(l == c and p != c for l, p, _, _ in rows)
        fp = sum(l != c and p == c for l, p, _, _ in rows)
        tn = len(rows) - tp - fn - fp
        assert rates[c] == (tp / (tp + fn) if tp + fn else None, fp / (fp + tn) if fp + tn else None)
    pos = [s for _, _, s, r in rows if r >= 4]
    neg = [s for _, _, s, r in rows if r < 4]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    got = ratings.like_roc_auc(spark, root).first()
    assert (got.n_pos, got.n_neg) == (len(pos), len(neg))
    assert math.isclose(got.auc, wins / (len(pos) * len(neg)), rel_tol=1e-9)
    scores = sorted({s for _, _, s, _ in rows}, reverse=True)
    points = []
    for t in scores:
        tp = sum(1 for s in pos if s >= t)
        fp = sum(1 for s in neg if s >= t)
        points.append((tp / len(pos), tp / (tp + fp)))
    points = [(0.0, points[0][1])] + points
    area = sum((r2 - r1) * (p1 + p2) / 2 for (r1, p1), (r2, p2) in zip(points, points[1:]))
    assert math.isclose(ratings.like_pr_auc(spark, root).first().auc, area, rel_tol=1e-9)


def test_als_jobs(spark, sf001):
    preds = ratings.als_rating_predictions(spark, sf001).collect()
    parts = _split(_clean(sf001))
    train_users = {u for u, _ in parts["train"]}
    train_items = {i for _, i in parts["train"]}
    want = {k for k in parts["test"] if k[0] in train_users and k[1] in train_items}
    assert {(r.user_id, r.item_id) for r in preds} == want
    grid = ratings.als_grid_search(spark, sf001).collect()
    assert len(grid) == 8 and sum(r.is_best for r in grid) == 1
    best = next(r for r in grid if r.is_best)
    assert best.rmse == min(r.rmse for r in grid)
    recs = ratings.movie_recommendation(spark, sf001).collect()
    rated = _rated(sf001)
    by_user = defaultdict(list)
    for r in recs:
        assert (r.user_id, r.item_id) not in rated
        by_user[r.user_id].append((r.rank, r.score))
    for items in by_user.values():
        items.sort()
        assert [x for x, _ in items] == list(range(1, len(items) + 1)) and len(items) <= 50
        assert all(a[1] >= b[1] for a, b in zip(items, items[1:]))


def test_unseen_movies_come_from_all_blocks(spark, monkeypatch):
    """Made-up ratings: users who rated much or little get the best of all other catalogue items."""
    rows = [(u, 3 * i, float(1 + (u * i + u) % 5)) for u in range(12) for i in range(200) if u == 0 or (u + i) % (u + 1) == 0]
    data = spark.createDataFrame(rows, "user_id long, item_id long, rating double").persist()
    model, catalogue = recommend.fit_als(data, rank=2, max_iter=2, reg=0.1), range(0, 540, 3)
    items = spark.createDataFrame([(i,) for i in catalogue], "item_id long")
    users, rated = data.select("user_id").distinct(), {row[:2] for row in rows if row[1] % 2 == 0 or row[0] == 0}
    scores = defaultdict(list)
    for row in recommend.predict_pairs(model, users.crossJoin(items)).collect():
        if (row.user_id, row.item_id) not in rated:
            scores[row.user_id].append(row.prediction)
    monkeypatch.setattr(recommend, "USER_BLOCK", 5)
    monkeypatch.setattr(recommend, "ITEM_BLOCK", 150)
    monkeypatch.setattr(recommend, "SCORE_BIN", 4)
    found = recommend.recommend_unseen(model, users, spark.createDataFrame(list(rated), "user_id long, item_id long"), 7, items).collect()
    got = defaultdict(list)
    for row in sorted(found, key=lambda row: row.rank):
        assert (row.user_id, row.item_id) not in rated and row.item_id in catalogue
        got[row.user_id].append(row.score)
    assert set(got) == set(range(1, 12))
    for user, best in got.items():
        assert best == pytest.approx(sorted(scores[user], reverse=True)[:7], abs=1e-5)


def test_a_block_passes_on_no_more_than_is_asked_for():
    users = pa.table({"user_id": [7, 8], "features": pa.array([[1.0], [1.0]], pa.list_(pa.float32())), "rated": pa.array([[1, 2, 99], []], pa.list_(pa.int64()))})
    items = pa.table({"item_id": [4, 3, 2, 1], "features": pa.array([[5.0], [5.0], [9.0], [8.0]], pa.list_(pa.float32()))})
    found = recommend._best_unseen(1)(users, items).to_pylist()
    assert found == [{"user_id": 7, "item_id": 3, "score": 5.0}, {"user_id": 8, "item_id": 2, "score": 9.0}]
