"""Apply the change feed to roles: deletions close open roles, and other changes trigger a refetch.

Throughout this module, ``changes`` holds the latest change per company.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.dates import utc_date
from firmlake.operators.feed import DELETION
from firmlake.operators.joins import join_summary
from firmlake.operators.roles import role_history
from firmlake.tables import ROLES, ROLES_TO_FETCH


def build_history_until_deletion(
    roles: DataFrame, roles_raw: DataFrame, changes: DataFrame
) -> DataFrame:
    """Build the :func:`role_history`, closing a deleted company's open roles on its deletion date.

    Snapshots on or after that date are ignored unless a later change reinstates the company.
    """
    deletions = changes.filter(_is_deletion()).select(
        "org_id", utc_date("changed_at").alias("ended")
    )

    def filter_before_deletion(snapshots: DataFrame) -> DataFrame:
        joined = snapshots.join(deletions, "org_id", "left")
        return joined.filter("ended is null or snapshot_date < ended").drop("ended")

    # Treat the deletion as a final snapshot with no roles.
    snapshot_dates = filter_before_deletion(roles_raw.select(*ROLES.key)).union(
        deletions
    )
    return role_history(filter_before_deletion(roles), snapshot_dates)


def roles_to_fetch(
    roles: DataFrame, roles_raw: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return changed, non-deleted companies with no snapshot fetched at or after the change."""
    fetches = roles.select("org_id", "fetched_at").union(
        roles_raw.select("org_id", "fetched_at")
    )
    latest_fetches = fetches.groupBy("org_id").agg(
        F.max("fetched_at").alias("last_snapshot_at")
    )
    return (
        changes.filter(~_is_deletion())
        .join(latest_fetches, "org_id", "left")
        .filter("last_snapshot_at is null or last_snapshot_at < changed_at")
        .select(*ROLES_TO_FETCH.columns)
    )


def with_feed_state(
    history: DataFrame, changes: DataFrame, to_fetch: DataFrame
) -> DataFrame:
    """Add each company's ``last_update_id``, and whether a fetch of its roles is ``pending``."""
    pending = to_fetch.selectExpr("org_id", "true as listed")
    feed_states = changes.select("org_id", "update_id").join(pending, "org_id", "left")
    return join_summary(history, feed_states, ["org_id"], "left").selectExpr(
        *history.columns, "update_id as last_update_id", "listed is not null as pending"
    )


def _is_deletion() -> Column:
    """Whether a change is a deletion with a timestamp.

    Without a timestamp there is no end date for the roles, so it is treated as a regular change.
    """
    return F.col("change_type").eqNullSafe(DELETION) & F.isnotnull("changed_at")
