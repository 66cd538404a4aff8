"""Reusable table transforms: joins, aggregates, windows and statistics."""
