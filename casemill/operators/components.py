"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node is contracted into its leader: the node with the lowest hash among
itself and its neighbours. The graph shrinks by a constant fraction per iteration regardless of
topology, so even a long chain converges in a logarithmic number of iterations. Fully contracted
components are excluded from later iterations.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from casemill.operators.groups import join_broadcast_or_salted, with_group_aggregates
from casemill.storage import materialize


def connected_components(links_df: DataFrame) -> DataFrame:
    """Return each linked ``node`` with a ``component`` id, an arbitrary node of its component.

    ``links_df`` has two columns of the same type. Edge direction, duplicates, nulls and self-loops
    are ignored. Every join is salted or broadcast to avoid skew from high-degree nodes and giant
    components.
    """
    edges_df = materialize(_normalize_edges(links_df), "edges")
    iterations = []
    while max_nodes := 2 * edges_df.count():
        leaders_df = materialize(
            _elect_leaders(edges_df, seed=len(iterations)), "leaders"
        )
        iterations.append((leaders_df, max_nodes))
        edges_df = materialize(
            _contract_edges(edges_df, leaders_df, max_nodes), "edges"
        )

    labels_df, max_labels = iterations.pop() if iterations else (edges_df, 0)
    for leaders_df, max_nodes in reversed(iterations):
        leader_labels_df = labels_df.toDF("leader", "component")
        joined_df = join_broadcast_or_salted(
            leaders_df, leader_labels_df, max_labels, "leader", "node", "left"
        )
        labels_df = materialize(joined_df.select("node", _final_leader()), "components")
        max_labels = max_nodes
    return labels_df.toDF("node", "component")


def aggregate_components(
    members_df: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Replace each member's ``component`` id with per-component aggregates, avoiding skew."""
    return with_group_aggregates(members_df, ["component"], aggregates, "node").drop(
        "component"
    )


def _normalize_edges(links_df: DataFrame) -> DataFrame:
    edges_df = links_df.toDF("a", "b").where(col("a") != col("b"))
    return edges_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _elect_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    ]
    endpoints = explode(array("a", "b")).alias("node")
    candidates_df = edges_df.select(endpoints, least(*ranked_endpoints).alias("offer"))
    return candidates_df.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _contract_edges(
    edges_df: DataFrame, leaders_df: DataFrame, max_nodes: int
) -> DataFrame:
    for endpoint, other_endpoint in ("ab", "ba"):
        edges_df = join_broadcast_or_salted(
            edges_df,
            leaders_df.toDF(endpoint, f"leader_{endpoint}"),
            max_nodes,
            endpoint,
            other_endpoint,
        )
    return _normalize_edges(edges_df.select("leader_a", "leader_b"))


def _final_leader() -> Column:
    """Return the component id, falling back to the leader if it has no label.

    A leader is absent from the next iteration only if its component is already fully contracted.
    """
    return coalesce("component", "leader").alias("component")
