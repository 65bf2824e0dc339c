"""Predefined queries over a folder of tables, each a function of `(spark, data_dir)`.

Queries use fixed dates and settings for the accounting period ending on `AS_OF` and write their
output to a new folder under `spark.checkpoint.dir`. Each module has a companion `_sql` module with
equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
