"""Batch jobs that read and write workspace artifacts."""
