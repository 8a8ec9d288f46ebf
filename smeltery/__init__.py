"""Batch and streaming PySpark pipelines for e-commerce data, built on a medallion architecture.

Source tables are ingested unchanged into Bronze, deduplicated to one current row per id in Silver, and
aggregated into marts in Gold. The README describes the jobs and how to run them.
"""

__version__ = "0.1.0"
