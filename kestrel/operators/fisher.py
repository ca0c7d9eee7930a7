"""Fisher discriminant projection (PCA, then linear discriminant analysis).

The scatter matrices come from distributed products of the rows, and of the class
means, with themselves.  The driver holds a few matrices as wide as the vectors
are long, whatever the numbers of rows and classes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from kestrel.session import cut_lineage
from kestrel.shipping import ship_by_value

RIDGE = 1e-6


def _gram(rows: DataFrame, vector: str) -> np.ndarray:
    """Sum over all rows of the vector times itself."""
    plain = MLUtils.convertVectorColumnsFromML(rows.select(vector), vector)
    return RowMatrix(plain).computeGramianMatrix().toArray()


def discriminant_basis(train: DataFrame, features: str, label: str) -> np.ndarray:
    """Columns that project vectors to at most C-1 dimensions, for C classes."""
    rows = cut_lineage(train.select(F.col(label).alias("label"), array_to_vector(features).alias("vector")))
    means = cut_lineage(rows.groupBy("label").agg(F.count("*").alias("n"), Summarizer.mean(F.col("vector")).alias("mean")))
    size = means.agg(F.sum("n").alias("n"), F.count("*").alias("classes")).first()
    scaled = means.select(array_to_vector(F.transform(vector_to_array("mean"), lambda x: x * F.sqrt("n"))).alias("vector"))
    centre = rows.agg(Summarizer.mean(F.col("vector"))).first()[0].toArray()
    centres, middle = _gram(scaled, "vector"), size["n"] * np.outer(centre, centre)
    every = _gram(rows, "vector")
    within, between = every - centres, centres - middle
    kept = max(1, min(size["n"] - size["classes"], len(centre)))
    _, axes = np.linalg.eigh(every - middle)
    axes = axes[:, ::-1][:, :kept]  # principal components, largest variance first
    within, between = axes.T @ within @ axes, axes.T @ between @ axes
    within += RIDGE * (np.trace(within) / kept + 1.0) * np.eye(kept)
    values, vectors = np.linalg.eig(np.linalg.solve(within, between))
    order = np.argsort(-values.real, kind="stable")
    return axes @ vectors.real[:, order[:max(1, min(size["classes"] - 1, kept))]]


def fisher_project(data: DataFrame, train_filter: Column, features: str = "pixels",
                   label: str = "label_name") -> DataFrame:
    """Replace ``features`` by ``fisher``: each row projected to at most C-1 discriminant dimensions.

    ``train_filter`` selects the rows the projection is fitted on.
    """
    basis = discriminant_basis(data.where(train_filter), features, label)

    def project(batches):
        for batch in batches:
            if batch.num_rows:
                column = batch.column(features)
                found = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) @ basis
                yield pa.record_batch([*(batch.column(name) for name in rest), pa.array(list(found), pa.list_(pa.float64()))], names=[*rest, "fisher"])

    rest = [name for name in data.columns if name != features]
    schema = StructType([data.schema[name] for name in rest]).add("fisher", ArrayType(DoubleType()))
    return cut_lineage(data.mapInArrow(project, schema))


ship_by_value(__name__)
