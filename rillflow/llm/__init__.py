"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to DataFrames that
works on a table of documents (``doc_id``, ``text`` and, where needed,
``source`` or ``lang``).  ``jobs`` applies them to stored tables.
"""
