"""Column expressions used by the operators.

Everything here builds a :class:`pyspark.sql.Column` from built-in Spark
functions, so it stays inside whole-stage code generation.
"""

from rillflow.functions.text import (
    split_dropping_trailing,
    space_tokens,
    strict_long,
    utf8_length,
)
from rillflow.functions.time import (
    epoch_ms,
    utc_day_of_ms,
    utc_floor_ts,
    batch_of_ms,
)
from rillflow.functions.binary import pack_history, history_pairs, packed_pair_count

__all__ = [
    "split_dropping_trailing",
    "space_tokens",
    "strict_long",
    "utf8_length",
    "epoch_ms",
    "utc_day_of_ms",
    "utc_floor_ts",
    "batch_of_ms",
    "pack_history",
    "history_pairs",
    "packed_pair_count",
]
