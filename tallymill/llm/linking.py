"""Shared similarity join helpers: exact deduplication, tiling and connected components.

A *node* represents all rows with the same value and takes their smallest id. A join partitions
nodes into *cells* so that matching nodes share a cell. To bound the work per task, a large cell is
split into blocks, and each pair of blocks is a *tile* processed by one task. A tile emits one row
per linked node, never one per pair.

Nodes already known to be connected form a *cluster*. A cell's largest cluster gets dedicated blocks
that are never compared with each other, so a huge group of near duplicates takes linear work.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit

from tallymill.llm.frames import join_lookup, fingerprint
from tallymill.operators.components import connected_components
from tallymill.workspace import materialize

TILE_KEY = ("cell", "low_block", "high_block")
TILE_EDGES_SCHEMA = "node bigint, other bigint, links bigint"


class ExactDuplicateGroups(NamedTuple):
    """``members`` is ``(id, digest)`` per id; ``nodes`` is ``(digest, node, copies, ...)``."""

    members: DataFrame
    nodes: DataFrame


def with_digest(df: DataFrame) -> DataFrame:
    """Add the ``digest`` of each row's ``value``."""
    return df.withColumn("digest", fingerprint(col("value")))


def group_exact_duplicates(df: DataFrame) -> ExactDuplicateGroups:
    """Group ``(id, digest)`` rows by digest, using the largest digest if an id has several.

    Any other columns must be functionally dependent on the digest and are kept on the nodes.
    """
    members = materialize(
        df.groupBy("id").agg(F.max("digest").alias("digest")), "members"
    )
    groups = members.groupBy("digest").agg(
        F.min("id").alias("node"), count("*").alias("copies")
    )
    values = df.drop("id").dropDuplicates(["digest"])
    return ExactDuplicateGroups(
        members, materialize(groups.join(values, "digest"), "nodes")
    )


def tiles(entries: DataFrame, load: Column) -> DataFrame:
    """Replicate each entry to the tiles that need it, adding ``TILE_KEY`` and ``block``.

    Each entry has a ``cell``, a ``node`` and a nullable ``cluster``. ``load`` is the fraction of a
    block that it occupies. Cells with only one entry or only one cluster produce no tiles.
    """
    top_cluster_expr = (
        "max(struct(load, entries, cluster)) FILTER (WHERE cluster IS NOT NULL) AS top"
    )
    cells = (
        entries.groupBy("cell", "cluster")
        .agg(count("*").alias("entries"), F.sum(least(load, lit(1))).alias("load"))
        .groupBy("cell")
        .agg(
            F.sum("entries").alias("entries"),
            F.sum("load").alias("load"),
            expr(top_cluster_expr),
        )
        .filter("entries > coalesce(top.entries, 1)")
        .withColumn("top", expr("if(load > 1, top, NULL)"))
        .selectExpr(
            "cell",
            "top.cluster AS settled",
            "int(ceil(load - coalesce(top.load, 0))) AS open_blocks",
            "int(ceil(coalesce(top.load, 0))) AS settled_blocks",
        )
    )
    block_expr = """if(cluster = settled, open_blocks + pmod(hash(node), settled_blocks),
                  pmod(hash(node), open_blocks))"""
    paired_block_expr = "explode(sequence(0, open_blocks - 1 + if(cluster = settled, 0, settled_blocks)))"
    return (
        join_lookup(entries, cells, ["cell"])
        .selectExpr(
            *entries.columns, f"{block_expr} AS block", f"{paired_block_expr} AS facing"
        )
        .withColumn("low_block", least("block", "facing"))
        .withColumn("high_block", greatest("block", "facing"))
        .drop("facing")
    )


def split_tile_blocks(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return the row indices of a tile's two blocks and whether they are the same block."""
    block = tile["block"].to_numpy()
    low = tile["low_block"][0].as_py()
    high = tile["high_block"][0].as_py()
    return np.flatnonzero(block == low), np.flatnonzero(block == high), low == high


def tile_links(tile: pa.Table, src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Aggregate the edges between rows ``src[i]`` and ``dst[i]`` into ``TILE_EDGES_SCHEMA``.

    Each linked node is returned with the number of rows it links to and, as ``other``, the root
    node of its connected component within the tile.
    """
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    degrees = np.zeros(len(nodes), np.int64)
    np.add.at(degrees, src, copies[dst])
    np.add.at(degrees, dst, copies[src])
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    linked = degrees > 0
    return pa.table(
        {"node": nodes[linked], "other": nodes[root[linked]], "links": degrees[linked]}
    )


def assign_components(groups: ExactDuplicateGroups, edges: DataFrame) -> DataFrame:
    """Return ``(id, node, n_links, component_id)`` per member, given the edges from all tiles."""
    edges = materialize(edges, "tile-links")
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(edges.select("node", "other"))
    min_node_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    per_node = (
        groups.nodes.select("digest", "node", "copies")
        .join(degrees, "node", "left")
        .join(join_lookup(components, min_node_ids, ["component"]), "node", "left")
        .selectExpr(
            "digest",
            "node",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(smallest, node) AS component_id",
        )
    )
    return join_lookup(groups.members, per_node, ["digest"]).drop("digest")
