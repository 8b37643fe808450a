"""Rating and review analytics on Spark.

Batch and streaming jobs over movie ratings (with movie and user dimensions)
and annotated hotel reviews: typed ingest of messy landing files, rating
means by movie, genre, gender and age band, review tokenisation with stop-word
removal, label counts, top words per group, data-quality checks and text
reports. Every job is a DataFrame plan built from Spark's own expressions.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs"]
