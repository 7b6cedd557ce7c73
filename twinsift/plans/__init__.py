"""Pipeline steps that read and write the lakehouse: load, detect, analyze, deduplicate and merge."""
