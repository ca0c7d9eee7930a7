"""Streams fed in several landings, restarted from their checkpoints, must end
equal to the batch answer, with nothing lost or repeated."""

import os
import tempfile
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from kestrel.streaming import commands, points
from tests import plain


@pytest.fixture
def fresh_work(spark):
    spark.conf.set("kestrel.work.dir", tempfile.mkdtemp(prefix="kestrel-stream-"))
    yield
    spark.conf.unset("kestrel.work.dir")


def _typed(root: str, name: str) -> pd.DataFrame:
    """A table with its parquet types kept (nullable integers stay integers)."""
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"), dtype_backend="pyarrow")


def _land(landing: str, name: str, part: pd.DataFrame, index: int) -> None:
    folder = os.path.join(landing, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    part.to_parquet(os.path.join(folder, f"part-{index:03d}.parquet"), index=False)


def _chunks(df: pd.DataFrame, order: str, n: int) -> list[pd.DataFrame]:
    df = df.sort_values(order, kind="stable").reset_index(drop=True)
    return [df.iloc[i * len(df) // n:(i + 1) * len(df) // n] for i in range(n)]


def test_streaming_kmeans_resumes(spark, sf001, fresh_work):
    landing = tempfile.mkdtemp(prefix="landing-")
    lines = _typed(sf001, "file_lines")
    pts = lines[lines.path.str.startswith("points/")]
    batch = pts.path.astype(str).str.extract(r"b(?P<b>[0-9]+)")["b"].astype(int)
    _land(landing, "file_lines", pts[batch <= 1], 0)
    points.streaming_kmeans(spark, landing).count()
    _land(landing, "file_lines", pts[batch > 1], 1)
    resumed = {(r.batch, r.cluster): (np.array(r.centre), r.weight) for r in points.streaming_kmeans(spark, landing).collect()}
    spark.conf.set("kestrel.work.dir", tempfile.mkdtemp(prefix="kestrel-stream-"))
    whole = {(r.batch, r.cluster): (np.array(r.centre), r.weight) for r in points.streaming_kmeans(spark, landing).collect()}
    assert resumed.keys() == whole.keys()
    for k in whole:
        assert np.allclose(resumed[k][0], whole[k][0]) and np.isclose(resumed[k][1], whole[k][1])


def test_command_stream_answers_once(spark, sf001, fresh_work):
    landing = tempfile.mkdtemp(prefix="landing-")
    for name in ("ratings", "movies", "rating_feed"):
        _land(landing, name, _typed(sf001, name), 0)
    cmds = plain.table(sf001, "commands")
    parts = _chunks(_typed(sf001, "commands"), "received_at", 2)
    _land(landing, "commands", parts[0], 0)
    commands.command_recommendations_stream(spark, landing).count()
    _land(landing, "commands", parts[1], 1)
    rows = commands.command_recommendations_stream(spark, landing).collect()
    fired = {c for c, line, u in zip(cmds.cmd_id, cmds.line, cmds.user_id)
             if line.upper() == "RECOMMEND" and not pd.isna(u)}
    keys = Counter((r.cmd_id, r.rank) for r in rows)
    assert all(n == 1 for n in keys.values())
    assert {r.cmd_id for r in rows} <= fired
    assert all(1 <= r.rank <= 5 for r in rows)
