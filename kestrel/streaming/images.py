"""Classifying images that arrive as base64 payload lines.

Payload lines are decoded to bytes, the bytes to pixels by Spark's image source;
the images are described and scored with the saved visual vocabulary and naive
Bayes model of the texture classifier, loaded once.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import images as img_ops
from kestrel.operators.naive_bayes import NaiveBayesModel
from kestrel.plans import images as image_jobs
from kestrel.session import job_dir
from kestrel.sources.images import decode_payloads
from kestrel.sources.lines import payloads
from kestrel.streaming.runner import read_batches, run_available, write_batch
from kestrel.tables import read_table_stream, table_path


def score_payloads(vocabulary: KMeansModel, model: NaiveBayesModel, payload_lines: DataFrame) -> DataFrame:
    """``path, line_no, predicted`` of the payload lines that hold an image."""
    pixels = decode_payloads(payload_lines).withColumn("path", F.concat_ws("#", "path", "line_no"))
    histograms = img_ops.word_frequencies(img_ops.image_descriptors(pixels), vocabulary)
    scored = image_jobs.classify_histograms(model, pixels.select("path"), histograms, ["path"])
    # The path itself may hold the mark: the line number stands behind the last one.
    return scored.select(F.regexp_replace("path", "#[0-9]+$", "").alias("path"),
                         F.substring_index("path", "#", -1).cast("long").alias("line_no"), F.col("prediction").alias("predicted"))


def stream_image_classification(spark: SparkSession, root: str) -> DataFrame:
    """Class of every image that arrives as a payload line, by the saved texture classifier."""
    out = job_dir(spark, "stream_image_classification", table_path(root, "file_lines"),
                  table_path(root, "images"), stamp_inputs=False)
    vocabulary, model = image_jobs.vocabulary(spark, root), image_jobs.image_model(spark, root)

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(score_payloads(vocabulary, model, batch), f"{out}/scored", batch_id)

    run_available(payloads(read_table_stream(spark, root, "file_lines")), process, f"{out}/checkpoint")
    return read_batches(spark, f"{out}/scored").drop("batch_id")
