"""Global numbering and running values that avoid single-task plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import cut_lineage

def _ranged(df: DataFrame, order: list, num_partitions: int | None) -> DataFrame:
    """Range-partition and sort ``df``; add ``_rk_pid`` (partition) and ``_rk_pos``
    (position inside it).  The result is checkpointed so both stay fixed when
    it is read more than once."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # Without an explicit count adaptive execution may merge adjacent range
    # partitions, which keeps the order and avoids many tiny partitions.
    ranged = (df.repartitionByRange(*order_cols) if num_partitions is None
              else df.repartitionByRange(num_partitions, *order_cols))
    ranged = (ranged
              .sortWithinPartitions(*order_cols)
              .withColumn("_rk_mid", F.monotonically_increasing_id()))
    ranged = cut_lineage(ranged)
    return (ranged.withColumn("_rk_pid", F.shiftright("_rk_mid", 33))
            .withColumn("_rk_pos", F.col("_rk_mid") - F.shiftleft(F.col("_rk_pid"), 33)).drop("_rk_mid"))


def dense_index(df: DataFrame, order: list, name: str = "row_id",
                num_partitions: int | None = None) -> DataFrame:
    """Number rows 0..N-1 in ``order`` without a single-partition window.

    Rows are range-partitioned and sorted on the order columns; each row's
    number is its partition's offset (a running sum over the per-partition
    counts, one row per partition) plus its position inside the partition.
    The order columns must identify rows uniquely for the numbering to be
    deterministic.
    """
    with_part = _ranged(df, order, num_partitions)
    counts = with_part.groupBy("_rk_pid").agg(F.count(F.lit(1)).alias("_rk_n"))
    offsets = counts.select(
        "_rk_pid",
        (F.sum("_rk_n").over(Window.orderBy("_rk_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_rk_offset"))
    offsets = offsets.fillna(0, subset=["_rk_offset"])
    return (with_part.join(F.broadcast(offsets), "_rk_pid")
            .withColumn(name, (F.col("_rk_offset") + F.col("_rk_pos")).cast("long"))
            .drop("_rk_pid", "_rk_pos", "_rk_offset"))


def cumulative(df: DataFrame, order: list, columns: list[str], how: str = "sum",
               inclusive: bool = True, prefix: str = "cum_",
               num_partitions: int | None = None) -> DataFrame:
    """Running sum or max of ``columns`` in ``order``, without a single-partition window.

    Each range partition computes its own running values; partition totals
    (one row per partition) give the offsets carried in from earlier
    partitions.  With ``inclusive=False`` a row's value covers only the rows
    before it (null for the first row).
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    with_part = _ranged(df, order, num_partitions)
    frame = Window.partitionBy("_rk_pid").orderBy("_rk_pos").rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    totals = with_part.groupBy("_rk_pid").agg(*[agg(c).alias(f"_rk_t_{c}") for c in columns])
    before = Window.orderBy("_rk_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_rk_pid", *[agg(f"_rk_t_{c}").over(before).alias(f"_rk_o_{c}") for c in columns])
    out = with_part.join(F.broadcast(offsets), "_rk_pid")
    for c in columns:
        inside = agg(c).over(frame)
        if how == "sum":
            value = F.coalesce(F.col(f"_rk_o_{c}"), F.lit(0)) + F.coalesce(inside, F.lit(0))
            if not inclusive:
                value = F.when(F.col(f"_rk_o_{c}").isNull() & inside.isNull(), F.lit(None)).otherwise(value)
        else:
            value = F.greatest(F.col(f"_rk_o_{c}"), inside)
        out = out.withColumn(f"{prefix}{c}", value)
    return out.drop("_rk_pid", "_rk_pos", *[f"_rk_o_{c}" for c in columns])
