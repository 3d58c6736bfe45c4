"""Batch jobs: each reads its input, runs several operators and stores or reports the result."""
