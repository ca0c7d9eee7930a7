"""Session construction and the shared work folder.

Jobs that persist state (stream checkpoints, saved models, stage outputs) keep
it below the folder named by ``spark.checkpoint.dir`` (or ``kestrel.work.dir``).  On a cluster that
setting must name a shared file system; only a local session without it gets a
private temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))


def build_session(master: str | None = None, app: str = "kestrel",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings every job expects."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


WORK_DIR_CONF = "kestrel.work.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, models and stage outputs.

    ``kestrel.work.dir`` (a runtime setting) overrides it, for example to give
    one run its own fresh state.
    """
    override = spark.conf.get(WORK_DIR_CONF, None)
    if override:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(override.rstrip("/") + "/rdd-checkpoints")
        return override.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="kestrel-")
        spark.sparkContext.setCheckpointDir(base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there.

    Used for intermediates read more than once: a lost executor then costs a
    re-read, not a recomputation of the whole lineage.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _code_stamp() -> str:
    digest = hashlib.sha1()
    for folder, _, files in sorted(os.walk(_PACKAGE_DIR)):
        for name in sorted(files):
            if name.endswith((".py", ".sql")):
                with open(os.path.join(folder, name), "rb") as handle:
                    digest.update(name.encode())
                    digest.update(handle.read())
    return digest.hexdigest()[:12]


_CODE_STAMP = _code_stamp()


# Streams keep their state across library versions; raise this when its layout changes.
STREAM_STATE_VERSION = "3"


def _source_stamp(spark: SparkSession, key: object, folders: bool) -> str:
    """``key``, and for an existing path the size and time of its files; of a folder's only with ``folders``."""
    text = str(key)
    if "/" not in text:
        return text
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(text)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path) or (fs.getFileStatus(path).isDirectory() and not folders):
        return text
    files = sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(path))
    return f"{text}@{files}"


def job_dir(spark: SparkSession, job: str, *keys: object, stamp_inputs: bool = True) -> str:
    """A stable folder for one job over given inputs and parameters.

    The folder name hashes the inputs with the size and time of their files,
    the parameters and the library code, so stored models and stage outputs are
    rebuilt when any of them changes.  Streams pass ``stamp_inputs=False``: new
    files join a landing folder, and a rerun resumes from the checkpoint, also
    after the code has changed.  A table that is a single file can only be
    replaced; its stream then starts anew.
    """
    digest = hashlib.sha1((_CODE_STAMP if stamp_inputs else STREAM_STATE_VERSION).encode())
    for key in keys:
        digest.update(_source_stamp(spark, key, stamp_inputs).encode())
        digest.update(b"\x00")
    return f"{work_root(spark)}/kestrel/{job}/{digest.hexdigest()[:16]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small marker file through Hadoop so it works on any file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(hadoop_path, True)
    stream.write(bytearray(text.encode()))
    stream.close()
