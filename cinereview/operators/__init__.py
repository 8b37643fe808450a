"""Reusable plan pieces: aggregations, joins, ranking and partitioning helpers."""
