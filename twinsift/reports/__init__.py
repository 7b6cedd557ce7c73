"""Read-only reports on data quality, threshold and rule impact, and review queues."""
