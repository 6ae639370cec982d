"""Joins against a side that is usually small.

``join_small`` broadcasts the small side only after measuring it: a bounded
count of its rows and the byte size of its string and binary columns.  Above
either limit the join is left to the planner (a shuffled hash or sort-merge
join, with adaptive execution splitting skewed keys), so a dictionary or
lookup table that outgrows memory degrades to a slower plan, never to an
out-of-memory failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 64 << 20


def measured_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and about ``max_bytes`` bytes.

    The measurement reads at most ``max_rows + 1`` rows.
    """
    var_cols = [
        f.name for f in df.schema.fields if f.dataType.typeName() in ("string", "binary")
    ]
    fixed = 8 * max(1, len(df.schema.fields) - len(var_cols))
    sizes = [F.coalesce(F.sum(F.octet_length(F.col(c))), F.lit(0)) for c in var_cols] or [F.lit(0)]
    probe = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"), sum(sizes).alias("b")).collect()[0]
    n, b = int(probe["n"]), int(probe["b"])
    return n <= max_rows and b + n * fixed <= max_bytes


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", **limits) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` if it measures small."""
    if measured_small(small, **limits):
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
