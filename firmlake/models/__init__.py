"""Spark ML models trained on annual financial statements."""
