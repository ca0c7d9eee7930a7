"""Term hashing compatible with Java's ``String.hashCode``.

A token's slot is ``h mod n`` taken non-negative, where ``h`` is the sum of the
token's UTF-16 code units times powers of 31 (the last unit times 1), wrapped
to a signed 32-bit integer.  This is the slot assignment of the classic RDD
``HashingTF``, so feature indices agree with models built that way.  The JVM
computes the hash itself through the ``reflect`` SQL function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_string_hash(col: Column | str) -> Column:
    """Signed 32-bit ``String.hashCode`` of a string column."""
    col = F.col(col) if isinstance(col, str) else col
    return F.call_function("reflect", F.lit("java.util.Objects"), F.lit("hashCode"),
                           col).cast("int")


def hashed_slot(col: Column | str, num_slots: int) -> Column:
    """Non-negative ``hashCode mod num_slots`` as an int."""
    return F.pmod(java_string_hash(col), F.lit(num_slots)).cast("int")
