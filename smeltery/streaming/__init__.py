"""Structured Streaming jobs that keep Bronze, Silver and the marts up to date as files arrive.

Ingested rows may be months late or future-dated, so the jobs use no watermarks and never drop late data.
"""
