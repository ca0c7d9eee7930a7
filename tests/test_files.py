"""Raw-file readers and writers on small files the tests write (all content made up)."""

import json
import os
import tempfile
from pyspark.sql import functions as F
from kestrel.sources import files, lines
from kestrel.streaming.runner import run_available, write_batch, read_batches


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)


def test_read_lines_keeps_empty_lines(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    _write(f"{folder}/a.txt", "first\n\nthird  spaced\n")
    _write(f"{folder}/b.txt", "only\n")
    got = sorted((os.path.basename(r.path), r.line_no, r.line) for r in files.read_lines(spark, folder).collect())
    assert got == [("a.txt", 1, "first"), ("a.txt", 2, ""), ("a.txt", 3, "third  spaced"), ("b.txt", 1, "only")]


def test_a_large_file_is_numbered_in_blocks(spark):
    folder = tempfile.mkdtemp(prefix="blocks-")
    content = [f"line {i} " + "x" * (i % 50) for i in range(3000)]
    _write(f"{folder}/big.txt", "\n".join(content))
    _write(f"{folder}/small.txt", "a\nb")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        rows = files.read_lines(spark, folder)
        found = rows.collect()
        tasks = spark.read.text(folder).rdd.getNumPartitions()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert tasks > 10
    assert sorted((row.line_no, row.line) for row in found if row.path.endswith("big.txt")) == list(enumerate(content, 1))
    assert sorted((row.line_no, row.line) for row in found if row.path.endswith("small.txt")) == [(1, "a"), (2, "b")]


def test_ratings_and_items_text(spark):
    folder = tempfile.mkdtemp(prefix="ratings-")
    _write(f"{folder}/ratings.dat", "1::10::4.5::1700000000\n2::11::3\n0::12::?::1::Title\nbad line\n")
    _write(f"{folder}/movies.dat", "10::Name: Part Two (1999)::Drama\n11::Plain (2001)\n")
    good, bad = files.read_ratings_text(spark, f"{folder}/ratings.dat")
    assert sorted(tuple(r) for r in good.collect()) == [(1, 10, 4.5, 1700000000), (2, 11, 3.0, None)]
    assert bad.count() == 2
    items = sorted(tuple(r) for r in files.read_items_text(spark, f"{folder}/movies.dat").collect())
    assert items == [(10, "Name: Part Two (1999)"), (11, "Plain (2001)")]


def test_json_ratings(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    rows = [{"UserId": "7", "MovieId": "10", "Rating": "4", "TimeStamp": "1700000000", "MovieTitle": "A"},
            {"UserId": "7", "MovieId": "11", "Rating": "?", "TimeStamp": "", "MovieTitle": "?"},
            {"UserId": "008", "MovieId": "12", "Rating": " 3.5 "}]
    _write(f"{folder}/feed.json", json.dumps(rows))
    good, bad = files.read_json_ratings(spark, f"{folder}/feed.json")
    assert sorted((r.user_id, r.item_id, r.rating, r.ts) for r in good.collect()) == [
        (7, 10, 4.0, 1700000000), (8, 12, 3.5, None)]
    assert [r.reason for r in bad.collect()] == ["bad rating"]


def test_vector_text_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="vectors-")
    df = spark.createDataFrame([(1.0, [0.5, 2.0, -3.25]), (0.0, [1.0, 0.0, 7.0])],
                               "label double, features array<double>")
    files.write_vectors_text(df, f"{folder}/labeled")
    back = files.read_lines(spark, f"{folder}/labeled").withColumn("path", F.lit("vectors/labeled-x"))
    got = sorted((r.label, list(r.features)) for r in lines.labeled_vectors(back).collect())
    assert got == [(0.0, [1.0, 0.0, 7.0]), (1.0, [0.5, 2.0, -3.25])]


def test_text_stream_two_landings(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="work-")
    _write(f"{landing}/one.txt", "a\nb\n")

    def process(batch, batch_id):
        write_batch(batch, f"{work}/out", batch_id)
    run_available(files.stream_lines(spark, landing), process, f"{work}/checkpoint")
    _write(f"{landing}/two.txt", "c\n")
    run_available(files.stream_lines(spark, landing), process, f"{work}/checkpoint")
    rows = sorted(r.line for r in read_batches(spark, f"{work}/out").collect())
    assert rows == ["a", "b", "c"]
