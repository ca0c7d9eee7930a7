import base64
import gzip
import hashlib
import os
import shutil

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from kestrel.llm.components import connected_components
from kestrel.llm.preference_format import format_preferences
from kestrel.llm.scratch import Scratch
from kestrel.llm.vector_links import vector_classes
from kestrel.llm.web_archive import read_archive, write_archive


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (500, 499), (500, 499)]
    roots = connected_components(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "test")).collect()
    assert dict(map(tuple, roots)) == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {499: 499, 500: 499}
    assert len(roots) == 73


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(30, 24))
    vectors = np.concatenate([centre + draw.normal(size=(12, 24)) * scale for centre, scale in zip(centres, np.linspace(0.05, 0.5, 30))])
    vectors = np.concatenate([vectors, vectors[:5], 2 * vectors[:3]])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    least = np.arange(len(vectors))
    for _ in least:
        least = np.where(links, least, len(least)).min(1)
    odd = [None, [], [0.0] * 24, [1.0, None], [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0]]
    rows = [(i, x.tolist(), 0) for i, x in enumerate(vectors)] + [(1000 + i, x, None) for i, x in enumerate(odd)]
    got = {row.vec_id: row for row in vector_classes(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    found = sum(got[i].n_links for i in range(len(vectors)))
    assert 0.99 * (links.sum() - len(links)) <= found <= links.sum() - len(links)
    assert np.mean([got[i].component_id == least[i] for i in range(len(vectors))]) > 0.99
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(1000, 1007))
    assert vector_classes(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


@pytest.mark.parametrize("file_bytes", [1 << 25, 600])
def test_archive_round_trip(spark, tmp_path, file_bytes):
    rows = [(i, f"http://a.example/{i} x", html) for i, html in enumerate(["<p>ä</p>", "", None, "<p>ä</p>", "b" * 3000, "c\r\n\r\nd", "<p>ä</p>"])]
    rows.append((None, None, "no id"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifest = write_archive(pages, f"{tmp_path}/web", file_bytes)
    largest = {}
    for i, _, html in rows:
        largest[html or ""] = i
    want = {(i, len((html or "").encode()), base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode(),
             "response" if largest[html or ""] == i else "revisit", None if largest[html or ""] == i else largest[html or ""]) for i, _, html in rows}
    got = read_archive(spark, f"{tmp_path}/web").collect()
    assert set(map(tuple, got)) == want and len(got) == len(rows)
    files = sorted(name for name in os.listdir(tmp_path / "web") if name.endswith(".warc.gz"))
    assert len(files) == manifest.count() and (len(files) > 1) == (file_bytes < 1000)
    write_archive(pages.repartition(4), f"{tmp_path}/again", file_bytes)
    for name in files:
        content = gzip.open(tmp_path / "web" / name).read()
        assert content.startswith(b"WARC/1.1\r\n") and content == gzip.open(tmp_path / "again" / name).read()
    assert {row.file: row.bytes for row in manifest.collect()} == {name: os.path.getsize(tmp_path / "web" / name) for name in files}
    assert sum(row.records for row in manifest.collect()) == len(rows)


def test_half_an_archive_is_not_read(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", f"page {i} " * 50) for i in range(20)], "page_id long, url string, html string")
    write_archive(pages, f"{tmp_path}/web", 2000)
    names = sorted(name for name in os.listdir(tmp_path / "web") if name.endswith(".warc.gz"))
    assert len(names) > 3 and read_archive(spark, f"{tmp_path}/web").count() == 20
    os.makedirs(tmp_path / "half")
    for name in names[::2]:
        shutil.copy(tmp_path / "web" / name, tmp_path / "half")
    with pytest.raises(AnalysisException):  # no manifest
        read_archive(spark, f"{tmp_path}/half")
    shutil.copytree(tmp_path / "web" / "manifest", tmp_path / "half" / "manifest")
    with pytest.raises(ValueError, match=names[1]):
        read_archive(spark, f"{tmp_path}/half")
    write_archive(pages.limit(0), f"{tmp_path}/empty")
    assert read_archive(spark, f"{tmp_path}/empty").count() == 0


def test_preferences_share_one_prompt(spark):
    # Turns made up for this test.
    ask, good, bad = ("user", "hi"), ("assistant", "yes"), ("assistant", None)
    schema = "pair_id long, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>, turns int"
    rows = [(1, [ask, good, ask, good], [ask, good, ask, bad], 0), (2, [ask, good], [ask, good], 0), (3, None, [good], 0), (4, [ask], [], 0), (None, None, None, None)]
    got = {row.pair_id: row for row in format_preferences(spark.createDataFrame(rows, schema)).collect()}
    assert got[1].shared_turns == 3 and got[1].prompt.count("<|im_start|>") == 3
    assert got[1].chosen == "<|im_start|>assistant\nyes<|im_end|>\n" and got[1].rejected == "<|im_start|>assistant\n<|im_end|>\n"
    assert [got[1].chosen[a:b] for a, b in got[1].chosen_mask] == ["yes<|im_end|>\n"]
    assert (got[2].shared_turns, got[2].chosen, got[2].rejected, got[2].chosen_mask) == (2, "", "", [])
    assert got[3].prompt == "" and got[3].chosen == "" and got[4].chosen and not got[4].chosen_mask and got[None].prompt == ""
