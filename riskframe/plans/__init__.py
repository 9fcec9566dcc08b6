"""Batch jobs over a lender's tables.

A job is a function that takes ``(spark, source_dir)`` and returns a DataFrame. Jobs that
also write tables or models accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module holds plain SQL reference queries for the matching
job module, which the tests use to verify its results.
"""
