"""Graph analysis of company relationships, based on each company's latest roles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.graphs import connected_components, distances_to_sinks
from firmlake.operators.joins import join_summary
from firmlake.operators.roles import (
    ACCOUNTANT,
    AUDITOR,
    BOARD,
    is_known_person,
    is_serving,
    get_latest_roles,
)


def build_holder_edges(roles: DataFrame) -> DataFrame:
    """Build edges from company ``a`` to every other company ``b`` that holds a role in it.

    Auditors and accountants are excluded because they are service providers, not related parties.
    """
    is_related = is_serving() & ~F.col("role_group").isin(AUDITOR, ACCOUNTANT)
    edges = get_latest_roles(roles).filter(
        is_related & (F.col("holder_org_id") != F.col("org_id"))
    )
    return edges.selectExpr("org_id as a", "holder_org_id as b")


def company_groups(roles: DataFrame) -> DataFrame:
    """Return each linked company with its connected component's ID (lowest ``org_id``) and size."""
    members = connected_components(build_holder_edges(roles)).toDF(
        "org_id", "component"
    )
    return _describe_components(members, "group")


def holder_chains(roles: DataFrame) -> DataFrame:
    """Return the shortest path length from each company to every reachable top-level holder."""
    return distances_to_sinks(build_holder_edges(roles)).toDF(
        "org_id", "top_org_id", "depth"
    )


def board_networks(roles: DataFrame) -> DataFrame:
    """Return each company with the ID (lowest ``org_id``) and size of its board network.

    Companies are connected through shared board members. The graph is bipartite, so a person on a
    thousand boards adds a thousand edges rather than half a million company pairs.
    """
    is_active_member = (F.col("role_group") == BOARD) & is_known_person() & is_serving()
    edges = (
        get_latest_roles(roles)
        .filter(is_active_member)
        .selectExpr(
            "concat('c', org_id) as a", "concat('p', person_born_on, person_name) as b"
        )
    )
    company_nodes = connected_components(edges).filter(F.col("node").startswith("c"))
    members = company_nodes.selectExpr("substr(node, 2) as org_id", "component")
    return _describe_components(members, "network")


def _describe_components(members: DataFrame, prefix: str) -> DataFrame:
    component_stats = members.groupBy("component").agg(
        F.min("org_id").alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_size")
    )
    return join_summary(members, component_stats, ["component"]).drop("component")
