"""Stored tables: one Parquet dataset per table name under a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Timestamps stored without a time zone are cast to instants, so epoch
    arithmetic behaves the same for both kinds of Parquet timestamp.
    """
    df = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    casts = [
        f.name for f in df.schema.fields if f.dataType.typeName() == "timestamp_ntz"
    ]
    for c in casts:
        df = df.withColumn(c, df[c].cast("timestamp"))
    return df
