"""Named jobs: ``job(spark, data_dir) -> DataFrame`` over the stored tables.

Modules group the jobs by subject.  Most jobs have a ``*_SQL`` constant next
to them: DuckDB SQL over the same tables that restates the result, used by
the tests to check the job.
"""
