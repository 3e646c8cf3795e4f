"""Readers for the raw input that fetchers write to the landing folder."""
