"""Maintain the sample of companies to harvest."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.config import SampleRule
from firmlake.errors import JobError
from firmlake.functions.dates import utc_date
from firmlake.operators.entities import drop_deleted_entities
from firmlake.operators.merge import insert_missing
from firmlake.operators.sampling import stratified_sample
from firmlake.store.journal import RunResult
from firmlake.store.store import Store
from firmlake.tables import ENTITIES, SAMPLE


def draw_sample(store: Store, rules: Sequence[SampleRule], now: datetime) -> None:
    """Overwrite the sample with a new one and log the per-rule and total counts."""
    with store.journal.run("sample") as results:
        rows_written = store.replace(SAMPLE, _draw_sample(store, rules, now))
        results.append(_build_run_result(store, rules, rows_written))


def extend_sample(
    store: Store, rules: Sequence[SampleRule], now: datetime
) -> DataFrame:
    """Insert newly sampled companies into the sample, leaving existing rows unchanged.

    Returns the extended sample, with new rows flagged in the ``added`` column.
    """
    with store.journal.run("sample", extend=True) as results:
        existing = store.read(SAMPLE)
        extended = insert_missing(
            existing, _draw_sample(store, rules, now), SAMPLE.key, ["selected_at"]
        )
        rows_written = store.merge(SAMPLE, extended.filter("added"))
        results.append(_build_run_result(store, rules, rows_written))
    existing_keys = existing.select("org_id", F.lit(False).alias("added"))
    return (
        store.read(SAMPLE).join(existing_keys, "org_id", "left").fillna({"added": True})
    )


def _draw_sample(store: Store, rules: Sequence[SampleRule], now: datetime) -> DataFrame:
    entities = drop_deleted_entities(store.read(ENTITIES))
    if entities.isEmpty():
        raise JobError("the register is empty; load it before drawing a sample")
    return stratified_sample(entities, rules, now)


def _build_run_result(
    store: Store, rules: Sequence[SampleRule], rows_written: int
) -> RunResult:
    date_col = utc_date("selected_at")
    rule_stats = (
        store.read(SAMPLE)
        .groupBy("rule")
        .agg(
            F.count("*").alias("companies"),
            F.min(date_col).alias("first"),
            F.max(date_col).alias("last"),
        )
        .collect()
    )
    sizes = {rule.name: 0 for rule in rules} | {
        row.rule: row.companies for row in rule_stats
    }
    return RunResult(
        rows_written=rows_written,
        min_date=min((row.first for row in rule_stats), default=None),
        max_date=max((row.last for row in rule_stats), default=None),
        details={"per_rule": sizes, "total": sum(sizes.values())},
    )
