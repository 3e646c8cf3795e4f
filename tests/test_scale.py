"""Test the physical plan properties required to run at scale."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from firmlake.operators.frames import count_by, empty_frame
from firmlake.operators.joins import join_summary
from firmlake.operators.responses import answers
from firmlake.operators.roles import (
    get_snapshot_upserts,
    get_latest_roles,
    role_history,
)
from firmlake.plans import discover_queries
from firmlake.sources.landing import API_PAGES, RESPONSES
from firmlake.store.store import Store
from firmlake.streaming.feed import stream_change_counts
from firmlake.streaming.harvest import stream_role_history
from firmlake.streaming.runner import catch_up
from firmlake.tables import ENTITIES, FETCH_STATUS, ROLE_HISTORY, ROLES, ROLES_RAW
from tests.made_up import (
    at,
    make_roles_body,
    change,
    make_feed_page,
    make_df,
    land,
    make_response,
    role,
    status,
    values,
)

QUERIES = discover_queries()
ROWS = 60_000
# Matches the grouping keys of an aggregate with one entry per role and snapshot date.
PERSON_SNAPSHOT_KEYS_PATTERN = r"keys=\[(?=[^]]*person_name)(?=[^]]*snapshot_date)"


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture
def plan_of(spark, spark_conf, data_root):
    spark_conf({"spark.sql.maxMetadataStringLength": 2000})
    return lambda name: get_executed_plan(
        QUERIES[name](spark, str(data_root / "sf0.01"))
    )


@pytest.fixture
def skewed(spark, spark_conf) -> DataFrame:
    """Disable automatic broadcast joins and return data with a third of its rows on one org_id."""
    spark_conf(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        }
    )
    return spark.range(ROWS, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 5000)) as org_id",
        "date_add(date'2026-01-05', int(if(id % 3 = 0, 0, -(id % 7)))) as snapshot_date",
        "md5(string(id)) as person_name",
    )


def largest_task_share(df: DataFrame) -> float:
    partition_stats = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max("person_name")
    )
    row_counts = [row[1] for row in partition_stats.collect()]
    return max(row_counts) / sum(row_counts)


def as_roles(df: DataFrame) -> DataFrame:
    return empty_frame(df.sparkSession, ROLES.columns).unionByName(
        df, allowMissingColumns=True
    )


def test_join_summary_splits_hot_key(skewed):
    counts = count_by(skewed, "org_id", name="size")
    assert largest_task_share(skewed.join(counts, "org_id")) > 1 / 3
    assert largest_task_share(join_summary(skewed, counts, ["org_id"])) < 0.1


def test_get_latest_roles_splits_skewed_snapshot(skewed):
    assert largest_task_share(get_latest_roles(skewed)) < 0.1


def test_role_history_uses_skew_join(skewed):
    assert "skew=true" in get_executed_plan(role_history(as_roles(skewed)))


def test_role_history_avoids_hash_aggregate_by_person_and_snapshot(skewed):
    plan = get_executed_plan(role_history(as_roles(skewed)))
    assert not re.search(PERSON_SNAPSHOT_KEYS_PATTERN, plan)


def test_streaming_role_history_avoids_hash_aggregate_by_person_and_snapshot(
    store, landing, tmp_path, monkeypatch
):
    def capture_plan_and_replace(self, table, rows):
        plans[table] = get_executed_plan(rows)
        return original_replace(self, table, rows)

    plans, original_replace = {}, Store.replace
    monkeypatch.setattr(Store, "replace", capture_plan_and_replace)
    land(tmp_path, RESPONSES, [make_response("roles", "7", make_roles_body("Per"))])
    stream_role_history(store, landing).awaitTermination()
    assert values(store.read(ROLE_HISTORY), "org_id") == ["7"]
    assert not re.search(PERSON_SNAPSHOT_KEYS_PATTERN, plans[ROLE_HISTORY])


def test_daily_snapshot_deduplication_does_not_sort_payloads(spark, spark_conf, capsys):
    spark_conf({"spark.sql.autoBroadcastJoinThreshold": -1})
    latest = make_response("roles", "1", make_roles_body("Eva"))
    other_org = make_response("roles", "2", make_roles_body("Ola"))
    older = make_response("roles", "1", make_roles_body("Per"), at(hours=-1))
    no_snapshot = make_response("roles", "1", {"rollegrupper": []}, at(hours=1))
    late_arrival = make_response("roles", "3", make_roles_body("Liv"), at(hours=-7))
    responses = make_df(
        spark, RESPONSES, [latest, other_org, older, no_snapshot, late_arrival] * 3
    )
    stored_tables = make_df(spark, ROLES, [role("3", at().date())]), make_df(
        spark, ROLES_RAW
    )

    snapshots = get_snapshot_upserts(
        *stored_tables, answers(responses.repartition(4), "roles")
    )

    expected = [
        (row["org_id"], row["response_id"], row["body"]) for row in (latest, other_org)
    ]
    assert values(snapshots, "org_id", "response_id", "body") == expected
    snapshots.explain("formatted")
    sort_inputs = re.findall(r"\(\d+\) Sort\w*\nInput .*", capsys.readouterr().out)
    assert sort_inputs
    assert not re.search(r"\b(body|roles)#", "".join(sort_inputs))


def test_partition_rewrite_splits_skewed_snapshot(spark, tmp_path, skewed):
    store = Store(spark, str(tmp_path), buckets=1)
    store.replace(ROLES, as_roles(skewed))
    snapshot = make_df(spark, ROLES, [role("1")])
    store.merge(ROLES, snapshot, keys=snapshot)
    rewritten_files = tmp_path.glob("tables/roles/*partitions*/*/*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in rewritten_files) < 0.2 * ROWS


def test_join_summary_splits_hot_key_in_micro_batch(store, landing, tmp_path, skewed):
    def process_batch(batch: DataFrame) -> None:
        df = batch.select("org_id").unionByName(skewed, allowMissingColumns=True)
        counts = count_by(df, "org_id", name="size")
        task_shares.append(largest_task_share(join_summary(df, counts, ["org_id"])))

    task_shares = []
    land(tmp_path, RESPONSES, [make_response("roles", "1")])
    catch_up(store, "any", landing.stream(RESPONSES), process_batch)
    assert task_shares[0] < 0.1


def test_window_group_limit_is_applied_before_shuffle(plan_of):
    assert (
        len(re.findall("WindowGroupLimit.*Partial", plan_of("head_per_stratum"))) == 2
    )


@pytest.mark.parametrize(
    "name", ["accounts_in_nok", "issuer_fundamentals", "filing_kpis"]
)
def test_plan_has_no_cartesian_or_nested_loop_join(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoop", plan_of(name))


def test_only_sampled_response_bodies_are_aggregated(plan_of):
    plan = plan_of("birth_date_coverage")
    assert plan.index("partial_max_by") < plan.index("LeftSemi")


def test_change_counts_avoid_python_udfs_and_shuffles(store, landing, tmp_path, capsys):
    land(tmp_path, API_PAGES, [make_feed_page(change(1, "1"))])
    query = stream_change_counts(store, landing)
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "from_json(" in plan
    assert not re.search("Python|Arrow|Exchange", plan)


def test_writes_one_file_per_date_partition_regardless_of_task_count(spark, store):
    dates = spark.range(240, numPartitions=8).selectExpr(
        "date_add('2026-01-01', int(id % 6))"
    )
    store.replace(ROLES, as_roles(dates.toDF("snapshot_date")))
    assert len(store.read(ROLES).inputFiles()) == 6
