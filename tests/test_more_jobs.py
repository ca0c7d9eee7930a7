"""Prepared documents, rows set aside, late posts, previews, review files and image descriptors."""

import math

import numpy as np
from pyspark.sql import functions as F

from kestrel.plans import  ratings
from tests import plain


def test_every_raw_rating_is_kept_or_set_aside(spark, sf001):
    raw, movies = plain.table(sf001, "ratings"), set(plain.table(sf001, "movies").item_id)
    sound = [not math.isnan(rating) and not math.isnan(ts) and 0.5 <= rating <= 5 and rating * 2 == int(rating * 2) and item in movies
             for rating, ts, item in zip(raw.rating.astype(float), raw.ts.astype(float), raw.item_id)]
    rows = ratings.ratings_quarantine(spark, sf001).collect()
    assert len(rows) == sound.count(False) > 0 and all(row.reason for row in rows)
    feed = plain.table(sf001, "rating_feed")
    aside = ratings.rating_feed_quarantine(spark, sf001).collect()
    kept = {row.submission_id for row in ratings.rating_feed_parse(spark, sf001).collect()}
    assert aside and kept | {row.submission_id for row in aside} == set(feed.submission_id) and not kept & {row.submission_id for row in aside}


def _tasks_of_two_groups(spark, root, job):
    """How many tasks hold rows of ``job`` over made-up messages of two groups, without broadcasts of Spark's own choice."""
    words = {"rec.kites": "wind string tail", "sci.lenses": "glass focus prism"}
    rows = [(f"{split}/{group}/{n}", f"{text} {text.split()[n % 3]}") for split in ("train", "test") for group, text in words.items() for n in range(60)]
    for name, table in (("articles", spark.createDataFrame(rows, "path string, text string")),
                        ("stopwords", spark.createDataFrame([("the",)], "word string")),
                        ("lemmas", spark.createDataFrame([("tails", "tail")], "form string, lemma string"))):
        table.write.parquet(f"{root}/{name}.parquet")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return job(spark, str(root)).select(F.spark_partition_id()).distinct().count()
    finally:
        for key in settings:
            spark.conf.unset(key)
