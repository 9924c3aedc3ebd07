"""Structured Streaming jobs.

``start_*`` functions take streaming DataFrames from any source and an output folder, and return a running
``LiveJob``. Restarting with the same folder resumes without data loss or duplicates. ``stream_*`` functions run
the same job over the input tables until all available data is processed, and return the results. ``sql/``
contains the DuckDB reference queries that the tests compare those results against.
"""
