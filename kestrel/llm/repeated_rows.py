"""A fixed order of rows that repeat both id and text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def other_columns(rows: DataFrame, names: list[str]) -> Column:
    """A hash of all columns but the text, to put repeated documents in the same order in every run.

    ``names`` are the documents' own column names, in the order of the columns of ``rows``.
    """
    rest = [f"`{column}`" for column, name in zip(rows.columns, names) if name != "text"]
    return F.xxhash64(F.to_json(F.struct(*rest)))
