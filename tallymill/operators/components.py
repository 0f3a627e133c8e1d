"""Connected components via iterative randomized graph contraction.

Each iteration labels every node with the lowest-hash node within two hops, then merges nodes that
share a label. Stars and cliques collapse in one iteration and a path shrinks to about a third, so
the iteration count is logarithmic in the longest path and each iteration processes a smaller graph.
See Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions" (2018).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from tallymill.operators.joins import broadcast_or_salted_join
from tallymill.workspace import materialize, release, temporary_tables

_BYTES_PER_LABEL = 64


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one ``(node, component)`` row per node that has an edge to another node.

    ``edges`` is undirected and has two bigint columns, ``node`` and ``other``. Each component is
    identified by one of its nodes. The result is materialized and intermediate tables are dropped.
    """
    with temporary_tables() as materialize_result:
        label_history = []
        edges = materialize(_symmetrize_edges(edges), "links")
        while edge_count := edges.count():
            # There are no more nodes than edges, which bounds the size of each label table.
            size_bytes = edge_count * _BYTES_PER_LABEL
            labels = materialize(
                _compute_contraction_labels(edges, len(label_history), size_bytes),
                "names",
            )
            label_history.append((labels, size_bytes))
            relabeled_edges = _relabel_nodes(
                _relabel_nodes(edges, "node", labels, size_bytes),
                "other",
                labels,
                size_bytes,
            )
            prev_edges, edges = edges, materialize(
                _symmetrize_edges(relabeled_edges), "links"
            )
            release(prev_edges)

        components, size_bytes = (
            label_history.pop() if label_history else (edges.toDF("node", "name"), 0)
        )
        for labels, prev_size_bytes in reversed(label_history):
            components, size_bytes = (
                _relabel_nodes(labels, "name", components, size_bytes),
                prev_size_bytes,
            )
        return materialize_result(
            components.selectExpr("node", "name AS component"), "components"
        )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    bidirectional_sql = "stack(2, node, other, other, node) AS (node, other)"
    return edges.filter("node != other").selectExpr(bidirectional_sql).distinct()


def _compute_contraction_labels(
    edges: DataFrame, seed: int, size_bytes: int
) -> DataFrame:
    def label_by_min_hash(candidates: DataFrame) -> DataFrame:
        node_hash = xxhash64("other", lit(seed))
        return candidates.groupBy("node").agg(min_by("other", node_hash).alias("name"))

    neighbors = edges.selectExpr("node", "explode(array(node, other)) AS other")
    return label_by_min_hash(
        _relabel_nodes(neighbors, "other", label_by_min_hash(neighbors), size_bytes)
    )


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, size_bytes: int
) -> DataFrame:
    """Replace node IDs in ``column`` with their labels, leaving unmatched nodes unchanged."""
    lookup_df = labels.selectExpr(f"node AS {column}", "name AS _new_name")
    joined_df = broadcast_or_salted_join(df, lookup_df, [column], "left", size_bytes)
    return joined_df.withColumn(column, coalesce("_new_name", column)).select(
        *df.columns
    )
