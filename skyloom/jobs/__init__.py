"""Batch jobs that read from input paths, validate the data and publish to output paths."""
