"""Running a stream until it has caught up, and batch-keyed outputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from kestrel.session import path_exists


STATE_STORE = {
    # State beyond memory stays on disk, and each micro-batch saves only its changes.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None],
                  checkpoint: str, name: str | None = None, mode: str = "append") -> None:
    """Process everything that has landed, then stop (``availableNow``).

    Restarting with the same ``checkpoint`` resumes after the last completed
    micro-batch.  With ``mode`` ``update``, ``process`` gets the groups that a
    micro-batch changed.
    """
    conf = stream.sparkSession.conf
    writer = (stream.writeStream.foreachBatch(process).outputMode(mode)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    before = {key: conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        conf.set(key, value)
    try:
        query = writer.start()  # a query keeps the settings that it starts with
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def write_batch(df: DataFrame, folder: str, batch_id: int, *partitions: str) -> None:
    """Replace the output of one micro-batch."""
    df.write.mode("overwrite").partitionBy(*partitions).parquet(f"{folder}/batch_id={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: str | None = None,
                 before: int | None = None) -> DataFrame | None:
    """All batch outputs in ``folder`` (optionally only batches before one).

    Where no batch has written a row there may be no file to take the columns from:
    the result is then None, or with a ``schema`` an empty table.
    """
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema) if schema else None
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    try:
        df = reader.option("basePath", folder).parquet(folder)
    except AnalysisException:
        return None
    if "batch_id" not in df.columns:
        return None
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df
