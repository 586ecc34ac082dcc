"""Streaming jobs: keep the cleaned tables and live aggregates current as reports arrive."""
