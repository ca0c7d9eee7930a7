"""kestrel: DataFrame jobs for text classification, sentiment, recommendation,
clustering, topic models, embeddings, image classification and post streams.

Every job is a plain function over Spark DataFrames.  Jobs that answer a whole
question take ``(spark, tables_root)`` where ``tables_root`` is a folder holding
one parquet table per name (``posts.parquet``, ``ratings.parquet`` ...).
"""

__version__ = "0.1.0"
