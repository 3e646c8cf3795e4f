"""Helpers for running streaming queries that merge micro-batches into a store.

Spark's checkpoint assigns each landed file to exactly one batch and replays the last batch after an
interruption. Every merge here is idempotent, so no input is lost or double-counted. Batch jobs
discover new input the same way, so a file is marked as read only after its rows are processed.
"""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from firmlake.store.location import Location
from firmlake.store.scratch import scratch_scope
from firmlake.store.store import Store


def get_state_store(store: Store, stream_name: str) -> Store:
    """Return the store for a stream's state between batches, located next to its checkpoint."""
    return Store(store.spark, _folder(store, stream_name).path, buckets=store.buckets)


def start_stream(
    store: Store,
    stream_name: str,
    df: DataFrame,
    merge_batch: Callable[[DataFrame], object],
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch of ``df`` to ``merge_batch``.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until it is stopped. Without
    one, it processes all available input and terminates.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            merge_batch(batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint = _folder(store, stream_name) / "checkpoint"
    return (
        df.writeStream.option("checkpointLocation", checkpoint.path)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def catch_up(
    store: Store,
    stream_name: str,
    df: DataFrame,
    merge_batch: Callable[[DataFrame], object],
) -> None:
    """Run ``merge_batch`` on a stream's unprocessed input, re-raising any exception it raises.

    A non-streaming ``df`` is processed as a single batch.
    """
    if not df.isStreaming:
        with scratch_scope():
            merge_batch(df)
        return
    errors: list[BaseException] = []

    def merge_and_capture_error(batch_df: DataFrame) -> None:
        try:
            merge_batch(batch_df)
        except BaseException as error:
            errors.append(error)
            raise RuntimeError(f"a batch of {stream_name} failed") from error

    query = start_stream(store, stream_name, df, merge_and_capture_error, None)
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if not errors:
            raise
    finally:
        query.stop()
    if errors:
        raise errors[0]


def _folder(store: Store, stream_name: str) -> Location:
    return store.root / "streams" / stream_name
