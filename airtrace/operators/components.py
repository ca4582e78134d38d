"""Connected components of a graph represented as an edge list."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from airtrace.operators.groups import get_max_kernel_rows, map_sorted_groups
from airtrace.session import materialize, materialize_as_files


def connected_components(
    edges: DataFrame, scope: Sequence[str] = (), task_edges: int | None = None
) -> DataFrame:
    """Label each node of the edges (`a`, `b`) with a `component`, the ID of one member node.

    Each distinct value of the `scope` columns defines a separate graph. Graphs are contracted with
    joins until none has more than `task_edges` edges, then each is solved within a single task.
    Every contraction is expected to remove at least a quarter of the nodes, regardless of graph
    topology (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    task_edges = task_edges or get_max_kernel_rows(edges.sparkSession)
    edges = materialize(edges.select(*scope, "a", "b"))
    contractions = []
    while not edges.groupBy(*scope).count().filter(f"count > {task_edges}").isEmpty():
        node_mapping = materialize(
            _choose_representatives(edges, scope, seed=len(contractions))
        )
        edges = materialize_as_files(_contract_edges(edges, node_mapping, scope))
        contractions.append(node_mapping)

    labels = map_sorted_groups(
        edges.withColumn("_graph", lit(0)),
        [*scope, "_graph"],
        "a",
        _label_graphs,
        edges.selectExpr(*scope, "a AS node", "a AS component").schema.toNullable(),
        scope=list(scope),
    )
    for node_mapping in reversed(contractions):
        labels = node_mapping.join(
            labels.withColumnRenamed("node", "representative"),
            [*scope, "representative"],
            "left",
        ).selectExpr(*scope, "node", "coalesce(component, representative) AS component")
    return labels


def _choose_representatives(
    edges: DataFrame, scope: Sequence[str], seed: int
) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    min_endpoint = f"IF((xxhash64({seed}, a), a) < (xxhash64({seed}, b), b), a, b)"
    endpoints = edges.selectExpr(
        *scope, "explode(array(a, b)) AS node", f"{min_endpoint} AS choice"
    )
    representative_expr = (
        f"min_by(choice, (xxhash64({seed}, choice), choice)) AS representative"
    )
    return endpoints.groupBy(*scope, "node").agg(expr(representative_expr))


def _contract_edges(
    edges: DataFrame, node_mapping: DataFrame, scope: Sequence[str]
) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = (
            edges.join(
                node_mapping.withColumnRenamed("node", endpoint), [*scope, endpoint]
            )
            .drop(endpoint)
            .withColumnRenamed("representative", endpoint)
        )
    non_loop_edges = edges.filter("a <> b")
    return non_loop_edges.selectExpr(
        *scope, "least(a, b) AS a", "greatest(a, b) AS b"
    ).distinct()


def _label_graphs(
    edges: pa.Table, group_starts: np.ndarray, scope: list[str]
) -> pa.Table:
    """Label all graphs in a batch at once, using union-find with hooking and pointer jumping."""
    endpoints = pa.chunked_array(edges["a"].chunks + edges["b"].chunks).combine_chunks()
    graph_ids = np.repeat(
        np.arange(len(group_starts)), np.diff(group_starts, append=len(edges))
    )
    codes = (
        np.tile(graph_ids, 2) * len(endpoints)
        + endpoints.dictionary_encode().indices.to_numpy()
    )
    _, first_idx, node_ids = np.unique(codes, return_index=True, return_inverse=True)
    a, b = np.split(node_ids, 2)

    root = np.arange(len(first_idx))
    while not np.array_equal(root[a], root[b]):
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while not np.array_equal(root, root[root]):
            root = root[root]

    columns = {name: edges[name].take(first_idx % len(edges)) for name in scope}
    return pa.table(
        {
            **columns,
            "node": endpoints.take(first_idx),
            "component": endpoints.take(first_idx[root]),
        }
    )
