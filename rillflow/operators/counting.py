"""Shared counting helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def heavy_hitters(values: DataFrame, col: str, share: float, count_name: str) -> DataFrame:
    """Values of ``col`` taking at least ``share`` of all rows, with their counts.

    Counts are exact (a partial hash aggregate per task, then one shuffle of
    the per-task counts), which meets any error allowance.  The total is taken
    from the same aggregated counts as a scalar subquery, so the input is
    scanned once.
    """
    counts = values.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    total = counts.select(F.sum(count_name)).scalar()
    return counts.where(F.col(count_name) >= F.lit(float(share)) * total)


def distinct_estimate(values: Column, lg_k: int = 12) -> Column:
    """Aggregate estimating the number of distinct non-null strings in ``values``.

    A mergeable HyperLogLog sketch (``hll_sketch_agg``) with ``2 ** lg_k``
    buckets; small sets are held exactly inside the sketch.  The sketch
    ignores the empty string, so it is counted on the side.
    """
    non_empty = F.when(values != "", values)
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg(non_empty, lg_k))
    has_empty = F.max(F.when(values == "", 1).otherwise(0))
    return F.coalesce(sketch, F.lit(0)) + F.coalesce(has_empty, F.lit(0))
