"""Readers for the inputs of the jobs."""

from rillflow.sources.tables import read_table
from rillflow.sources.messages import (
    read_messages,
    read_topic,
    read_messages_stream,
    distinct_records,
    scan_messages,
)
from rillflow.sources.text import read_text_dir, read_text_dir_stream, read_socket

__all__ = [
    "read_table",
    "read_messages",
    "read_topic",
    "read_messages_stream",
    "distinct_records",
    "scan_messages",
    "read_text_dir",
    "read_text_dir_stream",
    "read_socket",
]
