"""Database-style constraint checks, implemented as an aggregation."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.measures import total


def count_constraint_violations(
    df: DataFrame,
    key: Sequence[str],
    checks: Mapping[str, Column],
    group_by: Sequence[str] = (),
    date_column: str | None = None,
) -> DataFrame:
    """Count invalid rows and duplicate keys, for the whole table or per ``group_by`` group.

    Returns ``row_count``, one count per violation condition in ``checks``, ``repeated_keys`` (fully
    non-null keys that occur more than once), ``surplus_rows`` (their rows beyond the first), and
    ``sound``, which is true if there are no violations. An empty ``key`` allows duplicates. If
    ``date_column`` is given, its ``min_date`` and ``max_date`` are computed in the same pass.
    """
    date_aggs = {"min_date": F.min, "max_date": F.max} if date_column else {}
    per_key = df.groupBy(*group_by, *key).agg(
        F.count("*").alias("copies"),
        *(F.count_if(condition).alias(name) for name, condition in checks.items()),
        *(agg_func(date_column).alias(name) for name, agg_func in date_aggs.items()),
    )
    has_full_key = reduce(
        and_, (F.col(name).isNotNull() for name in key), F.lit(bool(key))
    )
    is_duplicate = has_full_key & (F.col("copies") > 1)
    counts = per_key.groupBy(*group_by).agg(
        total("copies").alias("row_count"),
        *(total(name).alias(name) for name in checks),
        F.count_if(is_duplicate).alias("repeated_keys"),
        total(F.when(is_duplicate, F.col("copies") - 1)).alias("surplus_rows"),
        *(agg_func(name).alias(name) for name, agg_func in date_aggs.items()),
    )
    return counts.withColumn(
        "sound", sum(map(F.col, checks), F.col("repeated_keys")) == 0
    )


def build_null_checks(columns: Sequence[str]) -> dict[str, Column]:
    """Build a ``missing_<column>`` violation condition for each non-nullable column."""
    return {f"missing_{name}": F.col(name).isNull() for name in columns}
