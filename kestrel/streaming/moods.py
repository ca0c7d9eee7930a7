"""The mood of the live post feed, minute by minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import longest_sentence
from kestrel.plans.sentiment import CLASSES, classify_sentences, has_text, sentiment_model
from kestrel.session import job_dir
from kestrel.sources.posts import read_post_stream
from kestrel.streaming.posts import follow_first_deliveries
from kestrel.streaming.runner import read_batches, write_batch
from kestrel.tables import table_path

MOODS = [name.replace(" ", "_") for name in CLASSES]


def follow_moods(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> str:
    """Run the stream over everything landed; returns its output folder.

    ``changes/`` holds what each micro-batch adds to the counts or takes back,
    ``timeline/`` the minutes that it changed, counted again as a whole.
    """
    model = sentiment_model(spark, root)
    out = job_dir(spark, "post_moods", table_path(root, "posts"), table_path(root, "rated_sentences"), stamp_inputs=False)

    def moods(posts: DataFrame, sign: int) -> DataFrame:
        spoken = posts.where(has_text("text")).select(
            F.date_trunc("minute", "created_at").alias("minute"), F.coalesce(longest_sentence("text"), F.lit("")).alias("sentence"))
        of_class = [F.sum(F.when(F.col("predicted") == i, sign).otherwise(0)).alias(name) for i, name in enumerate(MOODS)]
        return classify_sentences(model, spoken).groupBy("minute").agg(*of_class)

    def count(firsts: DataFrame, replaced: DataFrame | None, batch_id: int) -> None:
        changes = moods(firsts, 1)
        write_batch(changes if replaced is None else changes.union(moods(replaced, -1)), f"{out}/changes", batch_id)
        every = read_batches(spark, f"{out}/changes", before=batch_id + 1)
        touched = every.where(F.col("batch_id") == batch_id).select("minute").distinct()
        minutes = every.join(touched, "minute", "left_semi").groupBy("minute").agg(*[F.sum(name).alias(name) for name in MOODS])
        write_batch(minutes, f"{out}/timeline", batch_id)

    follow_first_deliveries(read_post_stream(spark, root, max_files_per_trigger), out, count)
    return out


def post_mood_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Posts per minute and sentiment class, as published last.

    A post's class is that of its longest sentence.
    """
    published = read_batches(spark, f"{follow_moods(spark, root)}/timeline")
    latest = published.groupBy("minute").agg(F.max("batch_id").alias("batch_id"))
    n_posts = sum((F.col(name) for name in MOODS[1:]), F.col(MOODS[0]))
    return published.join(latest, ["minute", "batch_id"]).select("minute", n_posts.alias("n_posts"), *MOODS).where("n_posts > 0")
