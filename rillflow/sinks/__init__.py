"""Writers for the results of the jobs."""

from rillflow.sinks.files import format_word_counts, quarantine, write_message_dump, write_text_batches, write_typed_batches
from rillflow.sinks.topic import publish, write_topic
from rillflow.sinks.console import preview

__all__ = [
    "write_text_batches",
    "write_typed_batches",
    "write_message_dump",
    "format_word_counts",
    "quarantine",
    "write_topic",
    "publish",
    "preview",
]
