"""Spark configuration fixtures for the corpus tests."""

import pytest


@pytest.fixture(autouse=True)
def few_partitions(spark_conf):
    spark_conf({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def without_broadcasts(monkeypatch, spark_conf):
    """Disable broadcast joins so that every join runs as if both sides were large."""
    monkeypatch.setattr("firmlake.llm.staging.BROADCAST_BYTES", -1)
    spark_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
