"""Erase the personal data of listed persons from all datasets with names and birth dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.errors import JobError
from firmlake.functions.measures import total
from firmlake.jobs.common import run_concurrently
from firmlake.operators.erasure import erase_from_documents, erase_from_roles
from firmlake.operators.frames import empty_frame, observe_metrics
from firmlake.operators.role_changes import build_history_until_deletion
from firmlake.sources.landing import RESPONSES, ROLE_DUMP, Landing
from firmlake.store.journal import RunResult
from firmlake.store.location import Location
from firmlake.store.scratch import materialize, scratch_scope
from firmlake.store.store import Store
from firmlake.tables import INBOXES, ROLE_CHANGES, ROLE_HISTORY, ROLES, ROLES_RAW


@scratch_scope()
def erase_persons(
    store: Store, landing: Landing, persons: DataFrame, output_dir: str
) -> DataFrame:
    """Write redacted copies of all tables and landed input with personal data to ``output_dir``.

    A store retains all previous table versions, so erasing in place would not remove the data.
    ``output_dir`` must not exist yet. It receives a single version of each affected table under
    ``tables``, and the role dumps and responses under ``landing``. The store's owner must swap
    these in and then delete the originals.

    Only counts are logged. Returns one row per raw roles document, keyed by ``origin`` and
    ``record_id``, with a ``readable`` flag, the count of roles ``erased`` and the redacted ``doc``.
    """
    target = Store(store.spark, output_dir, buckets=store.buckets)
    if target.root.exists():
        raise JobError(f"{output_dir} exists already, and could hold a listed person")
    # Materialize the list before the run starts so errors cannot leak its contents into the log.
    persons = materialize(persons.select("person_name", "person_born_on").distinct())
    with store.journal.run(ROLES.name, origin="erasure") as results:
        roles_written, (dumps, dump_metrics), (responses, response_metrics) = (
            run_concurrently(
                store.spark,
                lambda: _erase_from_tables(store, persons, target),
                lambda: _write_landing_table(
                    _erase_from_dumps(landing, persons), target.root, ROLE_DUMP.name
                ),
                lambda: _write_landing_table(
                    _erase_from_responses(landing, persons), target.root, RESPONSES.name
                ),
            )
        )
        unreadable_count = dump_metrics["unreadable"] + response_metrics["unreadable"]
        details = {ROLE_DUMP.name: dump_metrics, RESPONSES.name: response_metrics}
        results.append(
            RunResult("ok", roles_written, unreadable_count, details=details)
        )
    status_cols = "readable", "erased"
    responses = responses.filter(F.col("source") == ROLES.name)
    return dumps.selectExpr(
        "'role_dump' as origin", "doc_no as record_id", *status_cols, "doc"
    ).union(responses.selectExpr("'responses'", "response_id", *status_cols, "body"))


def _erase_from_tables(store: Store, persons: DataFrame, target: Store) -> int:
    roles_written = target.replace(ROLES, erase_from_roles(store.read(ROLES), persons))
    for table in filter(store.is_written, (ROLES_RAW, INBOXES[ROLES.name])):
        target.replace(table, erase_from_documents(store.read(table), "body", persons))
    if store.is_written(ROLE_HISTORY):
        # Rebuild the history: redacted roles are indistinguishable, so their intervals may merge.
        snapshots = target.read(ROLES), target.read(ROLES_RAW)
        target.replace(
            ROLE_HISTORY,
            build_history_until_deletion(*snapshots, store.read(ROLE_CHANGES)),
        )
    return roles_written


def _erase_from_dumps(landing: Landing, persons: DataFrame) -> DataFrame:
    dumps = landing.dumps(ROLE_DUMP)
    schema_df = empty_frame(dumps.sparkSession, ROLE_DUMP.columns)
    dumps_with_ids = schema_df.unionByName(dumps, allowMissingColumns=True).withColumn(
        "doc_no", F.coalesce("doc_no", F.xxhash64("doc"))
    )
    return erase_from_documents(dumps_with_ids, "doc", persons)


def _erase_from_responses(landing: Landing, persons: DataFrame) -> DataFrame:
    responses = landing.responses()
    is_role_response = F.col("source").eqNullSafe(ROLES.name)
    redacted = erase_from_documents(
        responses.filter(is_role_response).distinct(), "body", persons
    )
    return redacted.unionByName(
        responses.filter(~is_role_response), allowMissingColumns=True
    )


def _write_landing_table(
    df: DataFrame, root: Location, name: str
) -> tuple[DataFrame, dict]:
    """Write redacted input as a landing table and return it with its erasure metrics."""
    path = (root / "landing" / f"{name}.parquet").path
    observed, metrics = observe_metrics(
        df, erased=total("erased"), unreadable=F.count_if(~df.readable)
    )
    observed.write.parquet(path)
    return root.spark.read.schema(df.schema).parquet(path), metrics.get
