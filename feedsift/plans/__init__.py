"""End-to-end jobs that read input tables and write files or persisted tables."""
