"""Test the graph algorithms against a breadth-first search reference."""

from collections import defaultdict
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from firmlake.operators import graphs
from firmlake.reports.networks import board_networks, company_groups, holder_chains
from firmlake.tables import ROLES
from tests.made_up import make_df, role, values

EDGES_SCHEMA = "a string, b string"


def distances_from(start: str, edges: list[tuple]) -> dict[str, int]:
    adjacency = defaultdict(list)
    for a, b in edges:
        adjacency[a].append(b)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def random_edges(rng, num_nodes: int, num_edges: int) -> list[tuple]:
    return [tuple(map(str, rng.sample(range(num_nodes), 2))) for _ in range(num_edges)]


def members(components) -> set[frozenset]:
    rows = values(components)
    assert len({node for node, _ in rows}) == len(rows)
    groups = defaultdict(set)
    for node, component in rows:
        groups[component].add(node)
    return set(map(frozenset, groups.values()))


@pytest.fixture
def passes(monkeypatch) -> list:
    """Record the number of rows materialized in each pass of an algorithm."""
    row_counts = []
    materialize = graphs.materialize_measured

    def materialize_and_record(*args, **metrics):
        df, counts = materialize(*args, **metrics)
        row_counts.append(counts["rows"])
        return df, counts

    monkeypatch.setattr(graphs, "materialize_measured", materialize_and_record)
    return row_counts


@given(st.randoms(use_true_random=True))
def test_components_match_bfs_with_small_edge_chunks(spark, random):
    edges = random_edges(random, 300, random.randint(100, 260))
    edges += [("hub", str(leaf)) for leaf in range(1000, 1100)] + [
        ("x", "x"),
        *edges[:9],
    ]
    undirected_edges = edges + [(b, a) for a, b in edges]
    expected = {frozenset(distances_from(a, undirected_edges)) for a, _ in edges}
    actual = graphs.connected_components(
        make_df(spark, EDGES_SCHEMA, edges), chunk_edges=20
    )
    assert members(actual) == expected


def test_long_chain_converges_to_one_component_in_few_passes(spark, spark_conf, passes):
    spark_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chain = [(f"{n:05d}", f"{n + 1:05d}") for n in range(3000)]
    [component] = members(
        graphs.connected_components(make_df(spark, EDGES_SCHEMA, chain))
    )
    assert len(component) == 3001
    assert 1 < len(passes) < 25


@pytest.mark.parametrize("max_branches", [1, 8])
@given(random=st.randoms(use_true_random=True))
def test_distances_to_sinks_match_bfs(spark, max_branches, random):
    edges = random_edges(random, 70, random.randint(60, 120))
    start_nodes = {a for a, _ in edges}
    expected = [
        (node, target, distance)
        for node in start_nodes
        for target, distance in distances_from(node, edges).items()
        if target not in start_nodes
    ]
    actual = graphs.distances_to_sinks(
        make_df(spark, EDGES_SCHEMA, edges), max_branches
    )
    assert values(actual) == sorted(expected)


def test_long_chain_is_traversed_by_path_doubling(spark, passes):
    chain = [(str(n + 1), str(n)) for n in range(500)]
    cycle = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "a")]
    actual = values(
        graphs.distances_to_sinks(make_df(spark, EDGES_SCHEMA, chain + cycle))
    )
    assert actual == sorted((str(n), "0", n) for n in range(1, 501))
    assert len(passes) <= 12


def test_layered_graph_of_joint_holders_is_traversed_by_path_doubling(spark, passes):
    edges = [
        (f"{src}{n + 1}", f"{dst}{n}")
        for n in range(100)
        for src in "lr"
        for dst in "lr"
    ]
    actual = values(graphs.distances_to_sinks(make_df(spark, EDGES_SCHEMA, edges)))
    assert actual == sorted(
        (a, sink, int(a[1:])) for a in dict(edges) for sink in ("l0", "r0")
    )
    assert len(passes) <= 9


def test_hub_node_does_not_cause_path_explosion(spark, passes):
    edges = [(f"in{n}", "hub") for n in range(200)]
    edges += [
        edge for n in range(200) for edge in (("hub", f"out{n}"), (f"out{n}", "top"))
    ]
    assert graphs.distances_to_sinks(make_df(spark, EDGES_SCHEMA, edges)).count() == 401
    assert max(passes) <= 2 * len(edges)


def test_only_current_affiliate_roles_link_companies(spark):
    roles = [
        role("2", holder_org_id="10"),
        role("3", holder_org_id="2"),
        role("2", holder_org_id="3"),
        role("4", holder_org_id="4"),
        role("5", holder_org_id="10", role_group="REVI"),
        role("6", holder_org_id="10", resigned=True),
        role("7", date(2020, 1, 1), holder_org_id="10"),
        role("7", person="Eva"),
    ]
    roles_df = make_df(spark, ROLES, roles)
    assert values(company_groups(roles_df)) == [
        ("10", "10", 3),
        ("2", "10", 3),
        ("3", "10", 3),
    ]
    assert values(holder_chains(roles_df)) == [("2", "10", 1), ("3", "10", 2)]


def test_different_persons_with_same_name_do_not_link_boards(spark):
    roles = [
        role("1", person="Eva"),
        role("2", person="Eva", role_type="VARA"),
        role("2", person="Per"),
        role("3", person="Per"),
        role("4", person="Eva", person_born_on=date(1999, 9, 9)),
        role("5", person="EVA"),
        role("6", person="Eva", role_group="DAGL"),
        role("7", person="Eva", person_born_on=None),
    ]
    assert values(board_networks(make_df(spark, ROLES, roles))) == [
        ("1", "1", 3),
        ("2", "1", 3),
        ("3", "1", 3),
        ("4", "4", 1),
        ("5", "5", 1),
    ]


@pytest.mark.parametrize("report", [company_groups, holder_chains, board_networks])
def test_network_report_is_empty_without_roles(spark, report):
    assert report(make_df(spark, ROLES)).isEmpty()
