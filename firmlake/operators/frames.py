"""Helpers for building and combining DataFrames without leaving the JVM."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def empty_frame(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from the plans that use it."""
    null_columns = (
        f"cast(null as {data_type}) as `{name}`" for name, data_type in schema.items()
    )
    return spark.sql(f"select {', '.join(null_columns)} where false")


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small single-partition DataFrame of strings and numbers without a Python worker."""
    records_json = json.dumps([dict(zip(schema, row, strict=True)) for row in rows])
    fields_ddl = ", ".join(
        f"`{name}` {data_type}" for name, data_type in schema.items()
    )
    parsed = F.from_json(F.lit(records_json), f"array<struct<{fields_ddl}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the row count and named aggregates during the write."""
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    return (
        rows.observe(observation, F.count("*").alias("rows"), *metric_columns),
        observation,
    )


def count_by(rows: DataFrame, *keys, name: str) -> DataFrame:
    """Count the rows for each combination of ``keys``, in a column called ``name``."""
    return rows.groupBy(*keys).agg(F.count("*").alias(name))
