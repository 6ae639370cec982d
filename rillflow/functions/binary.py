"""Packed binary histories.

A history is a list of ``(item_id, ts_ms)`` pairs.  Its packed form, the value
stored per user in the key-value store, is a big-endian signed 32-bit count
``n`` followed by ``n`` pairs of big-endian signed 64-bit integers
``item_id, ts_ms``.  An empty history packs to the four bytes ``00000000``.

Both directions are built from ``hex``/``unhex``/``conv`` so they run as
generated code on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PAIR_BYTES = 16
_COUNT_BYTES = 4


def _hex_long(c: Column) -> Column:
    # hex() of a BIGINT is its 64-bit two's complement, without leading zeros.
    return F.lpad(F.hex(c.cast("bigint")), 16, "0")


def pack_history(history: Column) -> Column:
    """Pack an ``array<struct<item_id, ts_ms>>`` into the binary layout above."""
    count = F.lpad(F.hex(F.size(history).cast("bigint")), 8, "0")
    pairs = F.array_join(
        F.transform(history, lambda p: F.concat(_hex_long(p["item_id"]), _hex_long(p["ts_ms"]))),
        "",
    )
    return F.unhex(F.concat(count, pairs))


def packed_pair_count(value: Column) -> Column:
    """Declared pair count of a packed value, or null when the value is malformed.

    Well formed means: non-null, at least four bytes, a non-negative signed
    32-bit count ``n`` and a total length of exactly ``4 + 16 * n``.
    """
    length = F.octet_length(value)
    raw = F.conv(F.hex(F.substring(value, 1, _COUNT_BYTES)), 16, 10).cast("bigint")
    well_formed = (
        value.isNotNull()
        & (length >= _COUNT_BYTES)
        & (raw < F.lit(2**31))
        & (F.lit(_COUNT_BYTES) + F.lit(_PAIR_BYTES) * raw == length)
    )
    return F.when(well_formed, raw)


def _signed_long_at(value: Column, offset: Column) -> Column:
    # conv(..., 16, -10) reads the 64-bit pattern as a signed number.
    return F.conv(F.hex(F.substring(value, offset, 8)), 16, -10).cast("bigint")


def history_pairs(value: Column) -> Column:
    """Unpack a packed value into ``array<struct<item_id, ts_ms>>`` in stored order.

    Malformed values give null; a zero count gives an empty array.
    """
    n = packed_pair_count(value)
    positions = F.when(n > 0, F.sequence(F.lit(0).cast("bigint"), n - 1)).otherwise(
        F.array().cast("array<bigint>")
    )
    pairs = F.transform(
        positions,
        lambda i: F.struct(
            _signed_long_at(value, (i * _PAIR_BYTES + _COUNT_BYTES + 1).cast("int")).alias("item_id"),
            _signed_long_at(value, (i * _PAIR_BYTES + _COUNT_BYTES + 9).cast("int")).alias("ts_ms"),
        ),
    )
    return F.when(n.isNotNull(), pairs)
