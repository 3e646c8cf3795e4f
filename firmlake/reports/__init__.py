"""Descriptive reports, implemented as DataFrame transformations."""
