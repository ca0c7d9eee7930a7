"""Ends of texts, missing classes and late files."""

import pytest
from pyspark.sql import functions as F

from kestrel.functions.text import is_letters
from kestrel.operators.metrics import pr_auc
from kestrel.session import job_dir
from kestrel.sources import lines
from kestrel.sources.files import read_ratings_text
from kestrel.streaming.points import stream_cluster_assignments, streaming_kmeans


def test_a_final_line_break_is_no_letter(spark):
    rows = spark.createDataFrame([("word",), ("word\n",), ("é",), ("a\r",)], "t string")
    assert [row[0] for row in rows.select(is_letters("t")).collect()] == [True, False, True, False]


@pytest.mark.parametrize("parse, path, line", [
    (lines.dense_vectors, "vectors/dense-corpus-1.txt", "1 2 3 4 5 6 7 8"), (lines.labeled_vectors, "vectors/labeled-1.txt", "1, 2 3 4"),
    (lines.libsvm_vectors, "vectors/sparse-1.libsvm", "1 1:2 4:1"),
    (lambda rows: lines.point_rows(rows).where("reason is null"), "points/b1-p0.txt", "[1, 2,3]")])
def test_lines_with_a_carriage_return_are_malformed(spark, parse, path, line):
    rows = [(path, i, line + end) for i, end in enumerate(["", "\r", "\n"])]
    assert [row.line_no for row in parse(spark.createDataFrame(rows, "path string, line_no long, line string")).collect()] == [0]


def test_precision_recall_area_without_positives_is_null(spark):
    assert pr_auc(spark.createDataFrame([(0.5, 0), (0.7, 0)], "score double, label int")).first()[0] is None


@pytest.mark.parametrize("sep", ["|", ".", "::"])
def test_rating_separators_are_plain_text(spark, tmp_path, sep):
    (tmp_path / "ratings.txt").write_text(sep.join(["7", "8", "4", "99"]) + "\n")
    good, bad = read_ratings_text(spark, str(tmp_path / "ratings.txt"), sep)
    assert [tuple(row) for row in good.collect()] == [(7, 8, 4.0, 99)] and bad.count() == 0


def test_a_replaced_table_is_read_again(spark, tmp_path):
    table, folders = f"{tmp_path}/mail_lines.parquet", []
    for count in (1, 2):
        spark.range(count).write.mode("overwrite").parquet(table)
        folders += [job_dir(spark, "job", table), job_dir(spark, "job", table)]
    assert folders[0] == folders[1] != folders[2] == folders[3]


def test_shards_and_gaps_keep_the_weight_of_clusters(spark, tmp_path):
    def land(batch, shard, count):
        lines = [(f"points/b{batch}-p{shard}.txt", i, f"[{i},{i % 3},1]") for i in range(count)]
        spark.createDataFrame(lines, "path string, line_no long, line string").coalesce(1).write.mode("append").parquet(f"{tmp_path}/file_lines.parquet")

    for batch, shard, count in ((0, 0, 6), (5, 0, 3), (0, 1, 4)):
        land(batch, shard, count)
        centres = streaming_kmeans(spark, str(tmp_path))
    weights = {row[0]: row[1] for row in centres.groupBy("batch").agg(F.sum("weight")).collect()}
    assert weights == {0: pytest.approx(10), 5: pytest.approx(10 * 0.5 ** 0.5 + 3)}
    assert stream_cluster_assignments(spark, str(tmp_path)).count() == 13
