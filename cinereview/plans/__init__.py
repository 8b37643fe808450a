"""The jobs, by subject: ratings, reviews, data quality, reports, ingest and approximate counts."""
