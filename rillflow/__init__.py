"""rillflow: message, log and text stream analytics on Spark DataFrames.

The library turns raw message dumps, log files and text lines into tables and
streams with the DataFrame API.  Every operator is a function from DataFrames to
DataFrames, so the same code serves a backfill over stored tables and a
micro-batch of a Structured Streaming query.

Layout
------
``functions``  column expressions shared by the operators (splitting, strict
               number parsing, epoch times, packed binary histories).
``sources``    readers: message dumps and topics, text folders, JDBC tables.
``sinks``      writers: per-batch text and typed folders, JDBC, topics.
``operators``  the table operators, grouped by subject.
``plans``      named jobs of the form ``job(spark, data_dir) -> DataFrame`` that
               read the stored tables and run an operator chain.
``streaming``  Structured Streaming runners for the same jobs.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
