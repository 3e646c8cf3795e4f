"""Firmlake: Apache Spark ingestion, history and reporting for a national company register."""

__version__ = "0.1.0"
