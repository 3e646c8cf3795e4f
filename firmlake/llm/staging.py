"""Shared DataFrame helpers for corpus operators: input cleanup, staging tables and joins."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from firmlake.operators.frames import observe_metrics
from firmlake.session import apply_job_defaults
from firmlake.store.location import TemporaryFolder
from firmlake.store.scratch import get_checkpoint_folder

BROADCAST_BYTES = 64 << 20
_BUCKETS_PER_TASK = 4
_SALT_SQL = "pmod(hash({}), 64)"
_SALT_BITMASK_SQL = "bit_or(shiftleft(1L, salt)) as salts"
_EXPLODE_SALTS_SQL = (
    "explode(filter(sequence(0, 63), salt -> bit_get(salts, salt) = 1))"
)
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null id cannot be referenced and are dropped. For duplicate ids, the row with the
    greatest text is kept. The initial check for duplicates reads only the id column.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    nested_df = docs.select("doc_id", F.struct("*").alias("row"))
    max_row = F.max_by("row", F.struct("row.text", F.to_json("row")))
    return nested_df.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, deduplicated by id, with null text as empty."""
    return deduplicate_by_id(docs.select("doc_id", "text", *extra_cols)).withColumns(
        {"doc_id": F.col("doc_id").cast("long"), "text": F.coalesce("text", F.lit(""))}
    )


def configure_small_batches(spark: SparkSession) -> None:
    """Use small Parquet reader and Arrow batches, unless the session already sets these options.

    The default batch sizes suit narrow rows. With whole documents, a batch reaches tens of
    megabytes, which every step has to allocate again.
    """
    for key, value in _SMALL_BATCH_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


class StagedTable(NamedTuple):
    """A materialized intermediate table, with its row count and other observed metrics."""

    rows: DataFrame
    size: int
    measures: dict
    folder: TemporaryFolder


class Workspace:
    """Writes an operator's intermediate tables to the shared checkpoint folder."""

    def __init__(self, cleanup: ExitStack) -> None:
        self._cleanup = cleanup

    def stage(self, rows: DataFrame, /, **metrics: Column) -> StagedTable:
        """Eagerly write ``rows`` to a staging table that survives executor loss."""
        spark = rows.sparkSession
        folder = TemporaryFolder(get_checkpoint_folder(spark))
        self._cleanup.callback(folder.remove)
        path = (folder / "rows").path
        observed_df, observation = observe_metrics(rows, **metrics)
        observed_df.write.parquet(path)
        metric_values = observation.get
        return StagedTable(
            spark.read.schema(rows.schema).parquet(path),
            metric_values["rows"],
            metric_values,
            folder,
        )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Open a workspace that deletes its staged tables on exit; ``materialize`` results to keep them.

    Within this scope, each step's shuffle files are cleaned up as soon as its table is written.
    """
    apply_job_defaults(spark)
    with ExitStack() as cleanup:
        if spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
            cleanup.callback(spark.conf.unset, _SHUFFLE_CLEANUP_KEY)
        yield Workspace(cleanup)


def group_by_bucket(blocks_df: DataFrame, full_buckets: int) -> GroupedData:
    """Group blocks by ``bucket``, with enough partitions for ``full_buckets`` buckets of data."""
    shuffle_partitions = int(
        blocks_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(full_buckets // _BUCKETS_PER_TASK, shuffle_partitions)
    return blocks_df.repartition(num_partitions, "bucket").groupBy("bucket")


def with_group_aggregates(
    rows: DataFrame, key: str, /, having: str = "true", **aggregates: str
) -> DataFrame:
    """Add SQL aggregates, computed per ``key``, to each document row.

    Only groups that satisfy ``having`` are kept. Unlike a window, this never sends a hot key to a
    single task: rows are partially aggregated before the shuffle, and the join is salted 64 ways by
    ``doc_id``. Adaptive query execution splits any partitions that are still too large.
    """
    salted_df = rows.withColumn("salt", F.expr(_SALT_SQL.format("doc_id")))
    agg_cols = (F.expr(expr).alias(name) for name, expr in aggregates.items())
    aggregated_df = (
        salted_df.groupBy(key).agg(F.expr(_SALT_BITMASK_SQL), *agg_cols).filter(having)
    )
    return _join_by_salt(salted_df, aggregated_df, [key])


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: list[str], id_col: str = "doc_id"
) -> DataFrame:
    """Inner join ``rows`` to ``lookup_df`` on possibly skewed ``join_keys``, salted by ``id_col``."""
    salted_df = rows.withColumn("salt", F.expr(_SALT_SQL.format(id_col)))
    lookup_with_salts_df = lookup_df.join(
        salted_df.groupBy(join_keys).agg(F.expr(_SALT_BITMASK_SQL)), join_keys
    )
    return _join_by_salt(salted_df, lookup_with_salts_df, join_keys)


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    lookup_bytes: int,
    id_col: str = "doc_id",
) -> DataFrame:
    """Use a broadcast join if the measured ``lookup_bytes`` allow it, else :func:`salted_join`."""
    if lookup_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), join_key)
    return salted_join(rows, lookup_df, [join_key], id_col)


def prefilter_texts(texts: DataFrame, staged_ids: StagedTable) -> DataFrame:
    """Semi-join texts with ``staged_ids`` if it is small enough to broadcast; else return all."""
    if 16 * staged_ids.size > BROADCAST_BYTES:
        return texts
    return texts.join(
        F.broadcast(staged_ids.rows.select("doc_id").distinct()), "doc_id", "left_semi"
    )


def _join_by_salt(
    salted_df: DataFrame, lookup_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join on keys and salt, replicating each lookup row only for salts that occur with its key."""
    replicated_df = lookup_df.withColumn("salt", F.expr(_EXPLODE_SALTS_SQL)).drop(
        "salts"
    )
    return salted_df.join(replicated_df, [*join_keys, "salt"]).drop("salt")
