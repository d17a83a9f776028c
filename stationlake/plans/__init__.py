"""Batch jobs, grouped by domain.

Every job is a function ``job(spark, data_dir, *, options)`` that reads the tables in ``data_dir``
and returns a DataFrame. Jobs that persist tables or reports write them to ``lake_dir``, or to a new
working lake in the shared directory if none is given. The ``.sql`` files next to the jobs are DuckDB
reference queries; the tests compare their results with the job output.
"""
