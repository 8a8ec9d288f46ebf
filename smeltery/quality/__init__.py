"""Data quality checks: ingestion audits, order validation and cross-layer reconciliation."""
