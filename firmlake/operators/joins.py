"""Skew-aware and as-of joins, for which Spark has no built-in join type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_summary(
    df: DataFrame, summary: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed on ``key``, to a ``summary`` aggregated by that key.

    Adaptive query execution only splits a skewed join if both sides come directly from a shuffle,
    and an aggregate already partitioned by the join key does not. Passing it through a generator
    makes Spark discard that partitioning, so a hot key can be split across many tasks.
    """
    return df.join(summary.select(F.inline(F.array(F.struct("*")))), list(key), how)


def asof_join(
    left: DataFrame, right: DataFrame, key: str, at: str, since: str
) -> DataFrame:
    """Join each left row by ``key`` to the right row with the latest ``since`` on or before ``at``.

    The right columns are null if there is no match. Both sides are unioned and sorted into one
    timeline per key, which avoids a many-to-many join. With one row per key and date on each side,
    the date range bounds the size of each window partition.
    """
    value_columns = [name for name in right.columns if name != key]
    events = right.filter(F.col(since).isNotNull()).select(
        key, F.col(since).alias("_date"), F.struct(*value_columns).alias("_event")
    )
    timeline = left.withColumn("_date", F.col(at)).unionByName(
        events, allowMissingColumns=True
    )
    is_left = F.col("_event").isNull()
    running_window = (
        Window.partitionBy(key)
        .orderBy("_date", is_left)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "_match", F.last("_event", ignorenulls=True).over(running_window)
        )
        .filter(is_left)
        .select(*left.columns, "_match.*")
    )
