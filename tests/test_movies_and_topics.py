import random
from collections import Counter
from itertools import combinations

import pytest

from kestrel.operators.similar import common_fans
from kestrel.plans import movies, ratings_sql
from tests.oracle import run_sql, same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_similar_movies(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    ok, detail = same_rows(movies.similar_movies(spark, root), root, ratings_sql.SIMILAR_MOVIES_SQL)
    assert ok, detail


@pytest.mark.parametrize("block", [1, 3, 512])
def test_users_with_many_likes_are_split(spark, block):
    draw = random.Random(7)
    liked = {user: draw.sample(range(40), size) for user, size in enumerate([40, 25, 9, 2, 1])}
    rows = spark.createDataFrame([(u, i) for u, items in liked.items() for i in items], "user_id long, item_id long")
    want = Counter(pair for items in liked.values() for pair in combinations(sorted(items), 2))
    got = {(row.item_id, row.similar_id): row.common for row in common_fans(rows, block).collect()}
    assert got == want


def test_hit_rates(spark, sf001):
    result = movies.recommendation_hit_rate(spark, sf001)
    rows = {row.method: row for row in result.collect()}
    columns, want = run_sql(sf001, ratings_sql.POPULAR_HIT_RATE_SQL)
    assert result.columns == columns and [tuple(rows["popular"])] == want
    model = rows["model"]
    assert set(rows) == {"model", "popular"} and model[1:3] == rows["popular"][1:3]
    assert 0 < model.n_hits <= model.n_targets and model.hit_rate == model.n_hits / model.n_targets
