"""Listing jobs and reports, composed from the generic operators.

Each job takes a SparkSession and the directory of input tables, and returns its result. Jobs that
write also take ``output_dir``, which defaults to a new directory in shared storage. The ``sql``
directory contains DuckDB reference queries that the tests use to verify the exact results.
"""
