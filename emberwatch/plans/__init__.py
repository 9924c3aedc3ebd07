"""Batch jobs.

Each job takes ``(spark, data_dir)``, reads its input tables from that directory, and returns a DataFrame.
Settings are passed as keyword arguments. Jobs that write output also take ``output_dir``, which defaults to
a new directory under ``spark.checkpoint.dir``. ``sql/`` contains the DuckDB reference queries that the tests
compare job results against.
"""
