"""Answering RECOMMEND commands from a command stream.

A command fires when its line, upper-cased but not trimmed, equals
``RECOMMEND`` and it names a sender.  The ALS model is the tuned model of the
movie recommendation job, loaded once (tuned and saved first if absent).
Each firing command gets the sender's five best unseen movies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import recommend
from kestrel.plans import ratings as rating_jobs
from kestrel.session import job_dir
from kestrel.streaming.runner import read_batches, run_available, write_batch
from kestrel.streaming.transport import FolderTransport
from kestrel.tables import read_table, read_table_stream, table_path

COMMAND = "RECOMMEND"


def firing_commands(commands: DataFrame) -> DataFrame:
    return commands.where((F.upper(F.col("line")) == COMMAND) & F.col("user_id").isNotNull())


def command_recommendations_stream(spark: SparkSession, root: str, k: int = 5,
                                   transport=None) -> DataFrame:
    model, _ = rating_jobs.tune_and_save(spark, root)
    rated = rating_jobs.rated_pairs(spark, root).persist()
    movies = read_table(spark, root, "movies").select("item_id", "title").persist()
    titles = movies
    out = job_dir(spark, "command_recommendations", table_path(root, "commands"),
                  *[table_path(root, t) for t in ("ratings", "movies", "rating_feed")], k, stamp_inputs=False)
    transport = transport or FolderTransport(f"{out}/outbox")
    stream = firing_commands(read_table_stream(spark, root, "commands"))

    def process(batch: DataFrame, batch_id: int) -> None:
        commands = batch.select("cmd_id", "user_id").persist()
        recs = recommend.recommend_unseen(model, commands.select("user_id"), rated, k, movies)
        answers = (commands.join(recs, "user_id").join(titles, "item_id")
                   .select("cmd_id", "user_id", "rank", "item_id", "title", "score"))
        write_batch(answers, f"{out}/answers", batch_id)
        stored = spark.read.parquet(f"{out}/answers/batch_id={batch_id}")
        lines = stored.select(F.format_string("%d %d %d %s", "cmd_id", "user_id", "rank", "title")
                              .alias("line"))
        transport.send(lines, batch_id)
        commands.unpersist()

    run_available(stream, process, f"{out}/checkpoint")
    rated.unpersist()
    movies.unpersist()
    return read_batches(spark, f"{out}/answers").drop("batch_id")
