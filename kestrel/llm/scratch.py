"""Intermediate tables in the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import work_root

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Parquet stages of one job run, in a folder of its own.

    A stage cuts the plan: what follows reads files that outlive any executor.
    Its shuffle files go as soon as it is written.  ``drop`` removes a stage
    that nothing needs any more.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.root = f"{work_root(spark)}/{job}-{uuid.uuid4().hex}"
        self.count = 0
        self.saved: list[tuple[DataFrame, str]] = []

    def save(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.root}/{self.count}"
        before = self.spark.conf.get(CLEANUP, None)
        self.spark.conf.set(CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            if before is None:
                self.spark.conf.unset(CLEANUP)
            else:
                self.spark.conf.set(CLEANUP, before)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self.saved.append((saved, path))
        return saved

    def drop(self, *saved: DataFrame) -> None:
        for name in [path for df, path in self.saved if any(df is x for x in saved)]:
            self._delete(name)

    def folder(self, name: str) -> str:
        """A folder for other files of this run, which ``drop_folder`` removes."""
        return f"{self.root}/{name}"

    def drop_folder(self, name: str) -> None:
        self._delete(self.folder(name))

    def _delete(self, name: str) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
