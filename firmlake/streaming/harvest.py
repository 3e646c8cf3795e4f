"""Streaming jobs over harvest responses, which may arrive out of order or be duplicated.

Stored tables are filtered to each batch's companies before any shuffle, so the cost of a batch
scales with its size rather than with the full history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmlake.jobs.harvest import merge_accounts
from firmlake.jobs.roles import replace_role_snapshots, update_role_history
from firmlake.operators.fetch_status import advance_fetch_status, decisive_outcomes
from firmlake.operators.outcomes import classify_responses
from firmlake.operators.responses import answers
from firmlake.sources.landing import RESPONSES, Landing
from firmlake.store.scratch import materialize
from firmlake.store.store import Store
from firmlake.streaming.runner import start_stream, get_state_store
from firmlake.tables import ENTITIES, FETCH_STATUS, ROLES, Table

_DECISIVE_OUTCOMES = Table(
    "decisive_outcomes",
    {
        "org_id": "string",
        "source": "string",
        "fetched_at": "timestamp",
        "response_id": "bigint",
        "status": "string",
        "http_status": "int",
        "error": "string",
    },
    key=FETCH_STATUS.key,
    unique=False,
    by_company=True,
)


def stream_accounts_upsert(
    store: Store, landing: Landing, interval: str | None = None
) -> StreamingQuery:
    """Upsert every landed statement into the accounts history, even if its company is not due.

    Each stored row tracks its source response, so a late-arriving older one never overwrites it.
    """
    responses_df = landing.stream(RESPONSES).filter(F.col("source") == "accounts")

    def merge_batch(batch_df: DataFrame) -> None:
        merge_accounts(
            store, answers(batch_df, "accounts"), _get_distinct_companies(batch_df)
        )

    return start_stream(store, "accounts", responses_df, merge_batch, interval)


def stream_fetch_status(
    store: Store, landing: Landing, interval: str | None = None
) -> StreamingQuery:
    """Maintain the fetch status table, applying outcomes in event-time order, not arrival order.

    A late success cancels failures that were already counted, which a running count cannot undo.
    The stream therefore stores the initial status and the decisive outcomes for each (company,
    source) key, and recomputes the status of each batch's keys from that state.
    """
    state_store = get_state_store(store, "fetch_status")
    if not state_store.is_written(FETCH_STATUS):
        state_store.replace(FETCH_STATUS, store.read(FETCH_STATUS))

    def merge_batch(batch_df: DataFrame) -> None:
        incoming_df = materialize(
            classify_responses(batch_df).select(*_DECISIVE_OUTCOMES.columns)
        )
        keys_df = incoming_df.select(*FETCH_STATUS.key).distinct()
        existing_df = state_store.read_for(_DECISIVE_OUTCOMES, keys_df).join(
            keys_df, keys_df.columns, "left_semi"
        )
        outcomes_df = materialize(
            decisive_outcomes(incoming_df.unionByName(existing_df)).distinct()
        )
        state_store.merge(_DECISIVE_OUTCOMES, outcomes_df, keys=keys_df)
        initial_status_df = state_store.read_for(FETCH_STATUS, keys_df).join(
            keys_df, keys_df.columns, "left_semi"
        )
        entities_df = store.read_for(ENTITIES, keys_df)
        store.merge(
            FETCH_STATUS,
            advance_fetch_status(initial_status_df, outcomes_df, entities_df),
        )

    return start_stream(
        store, "fetch_status", landing.stream(RESPONSES), merge_batch, interval
    )


def stream_role_history(
    store: Store, landing: Landing, interval: str | None = None
) -> StreamingQuery:
    """Store role snapshots as they land, and maintain their validity intervals.

    Each batch reads and writes only its companies' buckets, so an adopted roles table is bucketed
    first. If there is no history yet, it is built in full by the first batch, or at stream startup
    if nothing has landed.
    """
    if store.is_adopted(ROLES) and store.buckets > 1:
        store.compact(ROLES)
    if landing.responses().isEmpty():
        update_role_history(store)
    responses_df = landing.stream(RESPONSES).filter(F.col("source") == "roles")

    def merge_batch(batch_df: DataFrame) -> None:
        replace_role_snapshots(
            store, answers(batch_df, "roles"), _get_distinct_companies(batch_df)
        )
        update_role_history(store)

    return start_stream(store, "role_history", responses_df, merge_batch, interval)


def _get_distinct_companies(batch_df: DataFrame) -> DataFrame:
    return materialize(batch_df.select("org_id").distinct())
