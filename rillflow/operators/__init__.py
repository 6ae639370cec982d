"""Table operators, grouped by subject.

Every operator takes and returns DataFrames and uses built-in Spark column
functions, so it runs unchanged on stored tables and on micro-batches.
"""
