"""Batch jobs that apply operators to landing zone data and write the results to a store."""
