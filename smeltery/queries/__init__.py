"""Pipeline jobs exposed as `(spark, data_dir)` query functions over an export of the shop database.

An export is a directory containing `src_<table>.parquet` (the current source snapshot) and `bronze_<table>.parquet`
(the full ingestion history). Queries that write tables use a new directory under `spark.checkpoint.dir`.

Each query that can be expressed in SQL has an equivalent `..._SQL` constant next to it, which runs in DuckDB
with the export's tables registered as views. The tests compare the two results.
"""
