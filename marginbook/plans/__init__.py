"""Batch jobs. Each reads its inputs, applies operators, writes any required tables and returns its result.

A job takes a Spark session and the input directory. Jobs that write tables also take the warehouse
directory, which defaults to a new directory under ``spark.checkpoint.dir``. Each module has a sibling
``<name>_sql`` module with equivalent DuckDB queries, used as a reference in the tests.
"""
