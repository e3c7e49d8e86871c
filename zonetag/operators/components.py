"""Connected components of arbitrarily large graphs, by iterative contraction."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame

from zonetag.kernels.graph import local_roots
from zonetag.operators.columns import to_named_columns
from zonetag.operators.lookup import join_lookup
from zonetag.session import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges between bigint nodes ``a`` and ``b``.

    A component is identified by its lowest node. In each pass, every task contracts the edges in its
    partition, and nodes shared by two tasks connect their local roots for the next pass. Roots are
    chosen with a new seed each time, so the graph shrinks by a constant factor regardless of node
    numbering, and a chain of any length takes a logarithmic number of passes.
    """
    parent_mappings, num_remaining_edges = [], True
    while num_remaining_edges:
        contracted, (num_remaining_edges,) = materialize_with_metrics(
            _contract_components(edges, seed=len(parent_mappings)),
            "count_if(root != parent)",
        )
        parent_mappings.append(contracted.select("node", "parent").distinct())
        edges = (
            contracted.where("root != parent")
            .selectExpr("least(root, parent) AS a", "greatest(root, parent) AS b")
            .distinct()
        )

    roots = parent_mappings.pop()
    for parent_mapping in reversed(parent_mappings):
        parent_roots = roots.selectExpr("node AS parent", "parent AS root")
        joined = parent_mapping.join(parent_roots, "parent", "left")
        roots = materialize(
            joined.selectExpr("node", "coalesce(root, parent) AS parent")
        )
    component_ids = roots.groupBy("parent").agg(
        *to_named_columns(component="min(node)")
    )
    return join_lookup(roots, component_ids, ["parent"]).select("node", "component")


def _contract_components(edges: DataFrame, seed: int) -> DataFrame:
    """Return one row per node and task containing it, with its local ``root`` and the ``parent`` it merges into."""
    # Rebalancing keeps a node's edges in one partition unless there are too many for one task.
    edges_by_node = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)").hint(
        "rebalance", "a"
    )
    # A total ordering ensures that a retried task forms the same batches and finds the same roots.
    node_roots = edges_by_node.sortWithinPartitions("a", "b").mapInArrow(
        functools.partial(local_roots, seed=seed),
        "node bigint, root bigint, is_home boolean",
    )
    parent = "min(IF(is_home, root, NULL)) OVER (PARTITION BY node)"
    return node_roots.selectExpr("node", "root", f"{parent} AS parent")
