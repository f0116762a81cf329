"""Predefined queries over a data directory, each a function of `(spark, data_dir)`.

A data directory holds one Parquet table, `<name>.parquet`, per input: the landed raw tables, the
packed dump files of the next delivery, and the recorded lookup API calls. Queries that write
output use a new warehouse in the shared checkpoint directory.

Where a module's results can be expressed in SQL, a companion `*_sql` module provides reference
queries for the tests.
"""
