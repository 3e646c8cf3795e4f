"""Merge rules. Each is idempotent and independent of the order in which input is applied."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    Uses an aggregate rather than a window, so a hot key is reduced before the shuffle.
    """
    return _pick_per_key(df, key, order_by, F.max_by)


def earliest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Like :func:`latest_per_key`, but return the row with the smallest ``order_by`` values."""
    return _pick_per_key(df, key, order_by, F.min_by)


def _pick_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    payload = F.struct(*(name for name in df.columns if name not in key))
    deduplicated = df.groupBy(*key).agg(
        agg_func(payload, F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(
        *(name if name in key else f"_row.{name}" for name in df.columns)
    )


def resolve_upserts(
    current: DataFrame, incoming: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest incoming row for each key, unless the current row is strictly newer.

    ``current`` must have one row per key. It is compared on the ``order_by`` columns it contains.
    """
    return drop_superseded(
        latest_per_key(incoming, key, order_by), current, key, order_by
    )


def drop_superseded(
    incoming: DataFrame, current: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Drop incoming rows whose key has a strictly newer current row according to ``order_by``."""
    version = F.struct(*(name for name in order_by if name in current.columns))
    return (
        incoming.join(current.select(*key, version.alias("_stored")), list(key), "left")
        .filter(F.col("_stored").isNull() | (version >= F.col("_stored")))
        .select(*incoming.columns)
    )


def get_changed_rows(
    current: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the incoming rows that have a new key or differ from the current row in any column."""
    payload = F.struct(*(name for name in incoming.columns if name not in key))
    return (
        incoming.join(current.select(*key, payload.alias("_stored")), list(key), "left")
        .filter(~payload.eqNullSafe(F.col("_stored")))
        .select(*incoming.columns)
    )


def replace_by_key(
    current: DataFrame, incoming: DataFrame, keys: DataFrame
) -> DataFrame:
    """Drop the ``current`` rows that match ``keys`` on all its columns, and add ``incoming``."""
    return incoming.unionByName(current.join(keys, keys.columns, "left_anti"))


def insert_missing(
    current: DataFrame, incoming: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Insert the earliest incoming row for each new key, and flag it in the ``added`` column."""
    new_rows = earliest_per_key(incoming, key, order_by).join(
        current, list(key), "left_anti"
    )
    inserts = new_rows.select(*current.columns, F.lit(True).alias("added"))
    return current.withColumn("added", F.lit(False)).unionByName(inserts)
