"""Data sources and sinks: databases, files, Bronze tables and versioned tables."""
