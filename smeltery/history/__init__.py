"""Change history derived from Bronze's full snapshots.

Everything builds on `get_daily_snapshots`, which keeps at most one row per id and ingestion date. Windows
partitioned by id are therefore bounded by the number of days, however many rows were ingested for the id.
"""
