"""Printing a preview of a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame


def preview(df: DataFrame, rows: int = 10) -> None:
    """Print up to ``rows`` rows of ``df`` (in no set order) to standard output."""
    df.show(rows, truncate=False)
