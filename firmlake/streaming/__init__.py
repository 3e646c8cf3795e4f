"""Structured Streaming jobs that incrementally update a store as input lands."""
