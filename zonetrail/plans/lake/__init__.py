"""Data lake ingestion: loading, validating, auditing and merging raw inputs."""
