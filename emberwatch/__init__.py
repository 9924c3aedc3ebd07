"""Emberwatch: security-log analytics on Apache Spark.

``sources`` handles ingestion, parsing and storage; ``operators`` contains the DataFrame transformations,
``functions`` the shared column expressions, ``plans`` the batch jobs and ``streaming`` the streaming jobs.
"""

__version__ = "0.1.0"
