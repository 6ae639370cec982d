"""Order-dependent operators that stay parallel when one group is huge.

A running count, a running maximum or the previous row inside a group (a topic
partition, a user) is usually written as a window over the whole group.  That
puts every row of the group into one task, and a hot group can hold a third of
all rows.  The helpers here cut each group into blocks of its ordering key,
compute a small per-block summary, carry the summary across blocks with a
window over the summary only, and finish inside each block.  A block is the
unit of work of one task, so no task sees more than one block of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.functions.time import MS_PER_MINUTE, floor_div

DEFAULT_OFFSET_BLOCK = 1 << 20


def _block(order_col: str, block_size: int) -> Column:
    return floor_div(F.col(order_col), block_size)


def position_in_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    block_size: int = DEFAULT_OFFSET_BLOCK,
    out_col: str = "position",
) -> DataFrame:
    """Add ``out_col``: the 0-based rank of each row in its group by ``order_col``.

    ``order_col`` must be integral and unique within a group (offsets of
    distinct records are).  Equivalent to ``row_number() - 1`` over the group,
    but the largest window is one block of ``block_size`` key values.
    """
    g = list(group_cols)
    blocked = df.withColumn("_blk", _block(order_col, block_size))
    counts = blocked.groupBy(*g, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = counts.withColumn(
        "_before",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(*g).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    inner = Window.partitionBy(*g, "_blk").orderBy(order_col)
    return (
        blocked.join(before, [*g, "_blk"])
        .withColumn(out_col, F.col("_before") + F.row_number().over(inner) - 1)
        .drop("_blk", "_before")
    )


def previous_in_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    carry: dict[str, str],
    block_size: int = DEFAULT_OFFSET_BLOCK,
) -> DataFrame:
    """Add, for each row, values from earlier rows of its group ordered by ``order_col``.

    ``carry`` maps an output column to a spec:

    * ``"prev:<col>"`` - ``<col>`` of the row just before (null for the first row);
    * ``"max:<col>"`` - the largest ``<col>`` among all earlier rows.

    ``order_col`` must be unique within a group.  Only one block of each group
    is sorted in one task.
    """
    g = list(group_cols)
    specs = {out: spec.split(":", 1) for out, spec in carry.items()}
    blocked = df.withColumn("_blk", _block(order_col, block_size))

    summary_aggs = []
    for out, (kind, col) in specs.items():
        if kind == "prev":
            summary_aggs.append(F.max_by(F.col(col), F.col(order_col)).alias(f"_last_{out}"))
        elif kind == "max":
            summary_aggs.append(F.max(col).alias(f"_max_{out}"))
        else:
            raise ValueError(f"unknown carry kind {kind!r}")
    summary = blocked.groupBy(*g, "_blk").agg(*summary_aggs)
    over_blocks = Window.partitionBy(*g).orderBy("_blk")
    carried = summary
    for out, (kind, _col) in specs.items():
        if kind == "prev":
            carried = carried.withColumn(f"_in_{out}", F.lag(f"_last_{out}").over(over_blocks))
        else:
            carried = carried.withColumn(
                f"_in_{out}",
                F.max(f"_max_{out}").over(over_blocks.rowsBetween(Window.unboundedPreceding, -1)),
            )
    carried = carried.select(*g, "_blk", *[f"_in_{out}" for out in specs])

    inner = Window.partitionBy(*g, "_blk").orderBy(order_col)
    out_df = blocked.join(carried, [*g, "_blk"])
    for out, (kind, col) in specs.items():
        if kind == "prev":
            local = F.lag(col).over(inner)
            out_df = out_df.withColumn(
                out, F.when(F.row_number().over(inner) == 1, F.col(f"_in_{out}")).otherwise(local)
            )
        else:
            local = F.max(col).over(inner.rowsBetween(Window.unboundedPreceding, -1))
            out_df = out_df.withColumn(out, F.greatest(local, F.col(f"_in_{out}")))
    return out_df.drop("_blk", *[f"_in_{out}" for out in specs])


def latest_state(asked: DataFrame, states: DataFrame, key: str, asked_at: str, state_at: str, columns: Sequence[str],
                 block_ms: int = MS_PER_MINUTE) -> DataFrame:
    """Add ``state`` to each row of ``asked``: the largest ``columns`` of its key's ``states`` up to its own time.

    Times are epoch milliseconds.  With the time as first column this is an
    as-of join: the latest row wins, and ties go to the larger further columns.  Repeated states change nothing.

    Both sides of a key form one time line and the state is a running maximum along it,
    so no row is paired with more than its own answer.  The time line is cut into blocks of ``block_ms``,
    and one row per block carries the maximum on, so a hot key is spread over many tasks.  A null key has no state.
    """
    state = F.struct(*columns)
    timeline = states.where(F.col(key).isNotNull()).select(key, F.col(state_at).alias("_at"), F.lit(0).alias("_kind"), state.alias("_state")).unionByName(
        asked.select(key, F.col(asked_at).alias("_at"), F.lit(1).alias("_kind"), F.struct(*asked.columns).alias("_row")), allowMissingColumns=True
    ).withColumn("_block", floor_div(F.col("_at"), block_ms))

    # Blocks that are only asked get a null maximum of their own.
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = timeline.where(F.col(key).isNotNull()).groupBy(key, "_block").agg(F.max("_state").alias("_most")).select(
        key, "_block", F.max("_most").over(earlier).alias("_carried"))
    inside = Window.partitionBy(key, "_block").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answered = timeline.join(carried, [key, "_block"], "left").withColumn("state", F.greatest(F.max("_state").over(inside), F.col("_carried")))
    return answered.where("_kind = 1").select("_row.*", "state")
