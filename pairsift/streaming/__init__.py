"""Structured Streaming jobs that incrementally update tables, reports and models as data arrives."""
