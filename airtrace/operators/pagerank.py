"""Weighted PageRank."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from airtrace.operators.groups import get_max_kernel_rows, map_sorted_groups
from airtrace.session import materialize


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    task_edges: int | None = None,
) -> DataFrame:
    """The `score` of each `node`, from edges (`source`, `target`, `weight`) between the nodes.

    Random jumps, and the scores of nodes without outgoing edges, spread evenly over all nodes.
    Iteration stops when the scores together move by less than `tolerance`. A graph with at most
    `task_edges` nodes and edges is iterated inside a task, which saves a hundred or so jobs; a
    larger one is iterated with joins.
    """
    totals = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    shares = edges.join(totals, "source").selectExpr(
        "source", "target", "weight / total AS share"
    )
    # A loop that carries nothing keeps every node in the graph, also one without edges.
    loops = nodes.selectExpr("node AS source", "node AS target", "0D AS share")
    links = materialize(shares.unionByName(loops))

    if links.count() > (task_edges or get_max_kernel_rows(links.sparkSession)):
        return _iterate_with_joins(links, damping, tolerance)
    return map_sorted_groups(
        links.withColumn("_graph", lit(0)),
        ["_graph"],
        "source, target",
        _iterate_in_task,
        links.selectExpr("source AS node", "share AS score").schema.toNullable(),
        damping=damping,
        tolerance=tolerance,
    )


def _iterate_with_joins(
    links: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    nodes = links.groupBy(col("source").alias("node")).agg(
        F.sum("share").alias("passes_on")
    )
    count = nodes.count()
    scores = nodes.withColumns({"score": lit(1 / count), "previous": lit(0.0)})
    while True:
        totals = scores.selectExpr(
            "sum(score * passes_on)", "sum(abs(score - previous))"
        )
        passed_on, change = totals.first()
        if change < tolerance:
            return scores.select("node", "score")
        spread_evenly = (1 - damping * passed_on) / count
        # A node's own values reach it along its loop, which saves a second join.
        scores = materialize(
            links.join(scores.withColumnRenamed("node", "source"), "source")
            .groupBy(col("target").alias("node"))
            .agg(
                (damping * expr("sum(score * share)") + spread_evenly).alias("score"),
                expr("max(score) FILTER (WHERE source = target) AS previous"),
                expr("max(passes_on) FILTER (WHERE source = target) AS passes_on"),
            )
        )


def _iterate_in_task(
    links: pa.Table, _: np.ndarray, damping: float, tolerance: float
) -> pa.Table:
    nodes = links["source"].unique()
    source, target = (
        pc.index_in(links[end], nodes).to_numpy() for end in ("source", "target")
    )
    share = links["share"].to_numpy()
    scores = np.full(len(nodes), 1 / len(nodes))
    change = 1.0
    while change >= tolerance:
        received = damping * np.bincount(target, scores[source] * share)
        previous = scores
        scores = received + (1 - received.sum()) / len(nodes)
        change = np.abs(scores - previous).sum()
    return pa.table({"node": nodes, "score": scores})
