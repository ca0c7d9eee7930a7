import math
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from kestrel.operators.fisher import fisher_project
from kestrel.streaming import points
from tests import plain

DEC = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"


def _lines(root, prefix):
    df = plain.table(root, "file_lines")
    return [(p, n, l) for p, n, l in zip(df.path, df.line_no, df.line) if p.startswith(prefix)]


def test_fisher_dimensions_follow_the_classes(spark):
    """130 made-up persons, more than any fixed number of components would tell apart."""
    draw = np.random.default_rng(6)
    faces = draw.normal(0, 1, (130, 140))
    rows = [(f"{i}", j, (faces[i] + draw.normal(0, 0.3, 140)).tolist()) for i in range(130) for j in range(4)]
    data = spark.createDataFrame(rows, "label_name string, copy int, pixels array<double>")
    found = fisher_project(data, F.col("copy") > 0).collect()
    assert {len(row.fisher) for row in found} == {129}
    known, labels = np.array([row.fisher for row in found if row.copy]), [row.label_name for row in found if row.copy]
    right = [labels[int(((known - row.fisher) ** 2).sum(1).argmin())] == row.label_name for row in found if not row.copy]
    assert np.mean(right) > 0.95


def test_streaming_kmeans_law(spark, sf001):
    cents = vectors_rows = points.streaming_kmeans(spark, sf001).collect()
    pts = points.point_stream_parse(spark, sf001).collect()
    m = Counter(r.batch for r in pts)
    a = 0.5 ** 0.1
    for b in sorted({r.batch for r in cents}):
        total = sum(r.weight for r in cents if r.batch == b)
        law = sum(m[x] * a ** (b - x) for x in m if x <= b)
        assert math.isclose(total, law, rel_tol=1e-9)
    centres = {(r.batch, r.cluster): np.array(r.centre) for r in vectors_rows}
    feats = {(r.path, r.line_no): np.array(r.features) for r in pts}
    for r in points.stream_cluster_assignments(spark, sf001).collect():
        d = {c: float(np.sum((feats[(r.path, r.line_no)] - centres[(r.batch, c)]) ** 2)) for c in range(3)
             if (r.batch, c) in centres}
        assert r.cluster == min(d, key=lambda c: (d[c], c))


def test_centres_of_many_batches_are_written_at_once(spark, sf001):
    files = list(Path(points.streaming_kmeans_job(spark, sf001), "centres").glob("batch=*/part-*.parquet"))
    writes = {file.name.split("-", 2)[2].split(".")[0] for file in files}
    assert len({file.parent for file in files}) > 1 and len(writes) == 1
