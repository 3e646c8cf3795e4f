"""Intermediate tables materialized in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives Spark
accurate size statistics, so it is broadcast only if it really is below the broadcast threshold.
"""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from firmlake.errors import JobError
from firmlake.operators.frames import observe_metrics
from firmlake.store.location import Location, TemporaryFolder

_CHECKPOINT_DIR = "spark.checkpoint.dir"
_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch cleanup", default=None)


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """Return the session's checkpoint folder, defaulting to a temporary one in local mode only."""
    sc = spark.sparkContext
    if folder := spark.conf.get(_CHECKPOINT_DIR, None) or sc.getCheckpointDir():
        return Location(spark, folder)
    if sc.master.partition("[")[0] != "local":
        raise JobError(
            f"set {_CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="firmlake-"))
    return Location(spark, sc.getCheckpointDir())


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized in this scope on exit. Also works as a decorator."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a temporary table, kept until the scope or application exits."""
    spark = rows.sparkSession
    folder = TemporaryFolder(get_checkpoint_folder(spark))
    if cleanup := _cleanup.get():
        cleanup.callback(folder.remove)
    path = (folder / "rows").path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measured(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return the ``rows`` count and the named metrics."""
    rows, observation = observe_metrics(rows, **metrics)
    return materialize(rows), observation.get
