"""Parsers for text data files held as ``path, line_no, line`` rows.

Every parser is strict: a line that does not have the documented form is
dropped (or returned by the ``*_quarantine`` variant) rather than guessed at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (no exponent, no NaN).
DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"

# Standard base64 with '=' padding only at the end.
BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"

LIBSVM_WIDTH = 692


def _under(lines: DataFrame, prefix: str) -> DataFrame:
    return lines.where(F.col("path").startswith(prefix))


def _numbers(pieces: Column) -> Column:
    return F.transform(pieces, lambda p: p.cast("double"))


def dense_vectors(lines: DataFrame, width: int = 8, prefix: str = "vectors/dense-") -> DataFrame:
    """``path, line_no, role, features``: lines of exactly ``width`` space-separated numbers.

    ``role`` is the word after ``dense-`` in the file name (corpus or query).
    """
    pieces = F.split(F.trim(F.col("line")), " ", -1)
    valid = (F.size(pieces) == width) & F.forall(pieces, lambda p: p.rlike(rf"^{DECIMAL}\z"))
    role = F.regexp_extract(F.element_at(F.split("path", "/"), -1), r"^dense-([a-z]+)-", 1)
    return (_under(lines, prefix).where(valid)
            .select("path", "line_no", role.alias("role"), _numbers(pieces).alias("features")))


def labeled_vectors(lines: DataFrame, width: int = 3, prefix: str = "vectors/labeled-") -> DataFrame:
    """``path, line_no, label, features`` from ``label, v1 v2 v3`` lines."""
    pattern = rf"^({DECIMAL}), *({DECIMAL}(?: {DECIMAL}){{{width - 1}}})\z"
    label = F.regexp_extract("line", pattern, 1)
    body = F.regexp_extract("line", pattern, 2)
    return (_under(lines, prefix).where(F.col("line").rlike(pattern))
            .select("path", "line_no", label.cast("double").alias("label"),
                    _numbers(F.split(body, " ", -1)).alias("features")))


def libsvm_vectors(lines: DataFrame, width: int = LIBSVM_WIDTH,
                   prefix: str = "vectors/sparse-") -> DataFrame:
    """``path, line_no, label, size, indices, values`` from LIBSVM lines.

    Indices are 1-based in the file, strictly ascending and at most ``width``;
    the output indices are 0-based.
    """
    pattern = rf"^({DECIMAL})((?: [0-9]+:{DECIMAL})*)\z"
    pairs = F.filter(F.split(F.regexp_extract("line", pattern, 2), " ", -1), lambda p: p != "")
    idx = F.transform(pairs, lambda p: F.substring_index(p, ":", 1).try_cast("int"))
    vals = F.transform(pairs, lambda p: F.substring_index(p, ":", -1).cast("double"))
    parsed = (_under(lines, prefix).where(F.col("line").rlike(pattern))
              .select("path", "line_no", F.regexp_extract("line", pattern, 1).cast("double").alias("label"),
                      idx.alias("_idx"), vals.alias("values")))
    ascending = F.col("_idx") == F.array_sort(F.array_distinct(F.col("_idx")))
    in_range = F.forall("_idx", lambda i: i.isNotNull() & (i >= 1) & (i <= width))
    return (parsed.where(ascending & in_range)
            .select("path", "line_no", "label", F.lit(width).alias("size"),
                    F.transform("_idx", lambda i: i - 1).alias("indices"), "values"))


def dense_from_sparse(size: int, indices: str = "indices", values: str = "values") -> Column:
    """A dense array of ``size`` doubles from strictly ascending 0-based indices.

    Each nonzero contributes the run of zeros since the previous index and
    its value, so the work per row follows the nonzeros, not the width.
    """
    idx, vals = F.col(indices), F.col(values)
    zero = F.lit(0.0)

    def piece(i, k):
        prev = F.coalesce(F.get(idx, k - 1), F.lit(-1))
        return F.concat(F.array_repeat(zero, i - prev - 1), F.array(F.get(vals, k)))

    last = F.coalesce(F.array_max(idx), F.lit(-1))
    return F.concat(F.flatten(F.transform(idx, piece)), F.array_repeat(zero, F.lit(size - 1) - last))


POINT = rf"^\[ *({DECIMAL}) *, *({DECIMAL}) *, *({DECIMAL}) *\]\z"


def point_rows(lines: DataFrame, prefix: str = "points/") -> DataFrame:
    """Point lines with ``batch`` (from ``b<batch>`` in the file name), parsed
    ``features`` and a quarantine ``reason`` (null for valid lines)."""
    batch = F.regexp_extract(F.element_at(F.split("path", "/"), -1), r"b([0-9]+)", 1).try_cast("int")
    features = F.array(*[F.regexp_extract("line", POINT, i).cast("double") for i in (1, 2, 3)])
    reason = (F.when(~F.col("line").rlike(POINT), "malformed")
              .when(F.exists(features, lambda x: F.isnan(x) | (F.abs(x) == float("inf"))), "not finite")
              .when(batch.isNull(), "no batch number"))
    return _under(lines, prefix).select("path", "line_no", "line", batch.alias("batch"),
                                        F.when(reason.isNull(), features).alias("features"),
                                        reason.alias("reason"))


def points(lines: DataFrame) -> DataFrame:
    rows = point_rows(lines)
    return rows.where(F.col("reason").isNull()).select("path", "line_no", "batch", "features")


def payloads(lines: DataFrame, prefix: str = "incoming/") -> DataFrame:
    """Valid base64 lines decoded to bytes (at least one byte)."""
    content = F.unbase64(F.col("line"))
    ok = F.col("line").rlike(BASE64) & (F.length("line") % 4 == 0) & (F.length("line") > 0)
    return (_under(lines, prefix).where(ok)
            .select("path", "line_no", content.alias("content"))
            .where(F.length("content") > 0))
