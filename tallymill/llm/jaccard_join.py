"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents that provably have no near-duplicate are filtered out (:mod:`jaccard_screen`), and
   exact duplicates collapse into one node.
2. Prefix filtering orders shingles by ascending frequency. A set of n shingles shares one of its
   n - T + 1 rarest with any similar set, where T is the overlap required by the threshold. Each
   prefix shingle maps to a cell keyed by the smallest node that contains it, so a group of
   near-duplicates lands in very few cells.
3. In each tile of a cell, every set runs as a T-occurrence query against an inverted index of the
   others (:mod:`divide_skip`). The returned count is the exact overlap.

Counting every link takes time quadratic in the size of a group of *distinct* near-duplicates,
spread over tiles of bounded size. Finding only the connected components is cheaper: an oversized
cell is first searched against its most typical sets (pivots), and nodes that end up in the same
component are not compared further. In both modes, sets with too few shared shingles to match the
smallest set of an oversized cell are pruned from it first, so pages that share a template but fall
short of the threshold are not compared at all.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    isnull,
    lit,
    max_by,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.llm.batches import (
    release_memory_if_large,
    pack_by_partition,
    packed_schema,
    partition_sort_order,
    unpack_values,
)
from tallymill.llm.divide_skip import PAGE_SIZE, InvertedIndex
from tallymill.llm.frames import join_lookup, column, filter_by_id, fingerprint
from tallymill.llm.jaccard_screen import required_overlap, screen
from tallymill.llm.linking import (
    TILE_KEY,
    TILE_EDGES_SCHEMA,
    group_exact_duplicates,
    assign_components,
    tile_links,
    split_tile_blocks,
    tiles,
    with_digest,
)
from tallymill.llm.shingles import hash_partition, shingle_sets
from tallymill.operators.components import connected_components
from tallymill.workspace import materialize, temporary_tables

_CELL_ASSIGNMENT_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "copies": pa.int64(),
        "n_shingles": pa.int64(),
        "n_shared": pa.int64(),
        "typicality": pa.float64(),
        "shared": pa.binary(),
        "cells": pa.list_(pa.int64()),
    }
)

# Per-row overhead added to the text size when sizing partitions.
_BYTES_PER_ROW = 64

# Screening processes about a third of the shingles and stores less per shingle.
_SCREENING_FACTOR = 4


@dataclass(frozen=True)
class JaccardSettings:
    """Settings for the Jaccard join.

    Only ``shingle_words`` and ``threshold`` affect the result; the others control task size.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    part_bytes: int = 4 << 20
    block_documents: int = 512
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at it are not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def jaccard_join(
    documents: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    count_links: bool = True,
) -> DataFrame:
    """Link the documents whose shingle sets are similar, and return one row per integer id.

    The columns are ``doc_id``, ``n_shingles``, ``component_id`` (smallest id in the connected
    component), ``n_links`` (number of directly linked documents) and ``n_rows`` (rows with this
    id). If ``count_links`` is false, ``n_links`` is omitted and the other columns are unchanged.

    Null texts and texts without words have no shingles and no links. Long texts are not truncated.
    Rows with a null id are dropped. Rows sharing an id are treated as one document; if their texts
    differ, the one with the largest fingerprint is used. Other columns are ignored, and empty input
    produces an empty result.
    """
    texts = documents.select(
        column(id_col).cast("bigint").alias("id"), column(text_col).alias("text")
    ).where("id IS NOT NULL")
    num_partitions = _estimate_num_partitions(
        texts, _SCREENING_FACTOR * settings.part_bytes
    )
    screened = materialize(
        screen(texts, settings.shingle_words, settings.ratio, num_partitions), "screen"
    )

    with temporary_tables() as persist:
        candidates = filter_by_id(
            texts, "id", screened.where("NOT isolated").select("id"), keep=True
        )
        groups = persist(
            _find_duplicate_groups(candidates, settings, count_links), "searched"
        )
    return screened.join(groups, "id", "left").selectExpr(
        "id AS doc_id",
        "coalesce(size, n_shingles) AS n_shingles",
        "if(size > 0, component_id, id) AS component_id",
        *(["if(size > 0, n_links, 0) AS n_links"] if count_links else []),
        "n_rows",
    )


def drop_near_duplicates(
    documents: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate each group found by :func:`jaccard_join` to one row with the smallest id.

    All columns are preserved, and rows with a null id pass through unchanged.
    """
    groups = jaccard_join(documents, settings, id_col, text_col, count_links=False)
    groups = materialize(groups, "groups")
    duplicate_ids = groups.where("component_id != doc_id OR n_rows > 1").select(
        "doc_id"
    )
    repeated_canonical_ids = groups.where(
        "component_id = doc_id AND n_rows > 1"
    ).select("doc_id")
    canonical_rows = (
        filter_by_id(documents, id_col, repeated_canonical_ids, keep=True)
        .select(column(id_col), fingerprint(column(text_col)), struct("*"))
        .toDF("id", "digest", "row")
        .groupBy("id")
        .agg(max_by("row", "digest").alias("row"))
        .select("row.*")
    )
    return filter_by_id(documents, id_col, duplicate_ids, keep=False).union(
        canonical_rows
    )


def _find_duplicate_groups(
    texts: DataFrame, settings: JaccardSettings, count_links: bool
) -> DataFrame:
    """Group the texts with :func:`assign_components` and add each shingle set's ``size``."""
    deduplicated = group_exact_duplicates(
        with_digest(materialize(texts.toDF("id", "value"), "suspects"))
    )
    nodes = deduplicated.nodes.selectExpr("node", "copies", "value AS text")
    cell_assignments = materialize(_assign_cells(nodes, settings), "sets")
    entries = _build_cell_entries(cell_assignments, settings)
    find_edges = _find_cell_edges if count_links else _find_spanning_edges
    groups = assign_components(
        deduplicated, find_edges(entries, cell_assignments, settings.ratio)
    )
    return join_lookup(
        groups, cell_assignments.selectExpr("node", "n_shingles AS size"), ["node"]
    )


def _estimate_num_partitions(texts: DataFrame, partition_bytes: int) -> int:
    """Estimate the partition count needed to keep each under ``partition_bytes`` and use all cores."""
    row_bytes = coalesce(octet_length("text"), lit(0)) + _BYTES_PER_ROW
    total_bytes = texts.agg(F.sum(row_bytes)).first()[0] or 0
    return max(
        math.ceil(total_bytes / partition_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )


def _assign_cells(nodes: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return each node with its prefix cells and the shingles it shares with any other node.

    Each partition sends one frequency request per distinct shingle and receives the responses in
    request order. A frequent shingle therefore costs one entry per partition, not one per document.
    """
    num_partitions = _estimate_num_partitions(nodes, settings.part_bytes)
    partitions = nodes.withColumn(
        "part", pmod(xxhash64("node"), lit(num_partitions))
    ).groupBy("part")
    responses_df = (
        partitions.applyInArrow(
            lambda partition: release_memory_if_large(
                _build_frequency_requests(partition, settings, num_partitions),
                partition,
            ),
            packed_schema("hashes", "counts", "leaders") + ", asker bigint",
        )
        .groupBy("part")
        .applyInArrow(
            lambda requests: release_memory_if_large(
                _build_frequency_responses(requests), requests
            ),
            packed_schema("counts", "leaders") + ", answerer bigint",
        )
    )
    return partitions.cogroup(responses_df.groupBy("part")).applyInArrow(
        lambda partition, responses: release_memory_if_large(
            _select_prefix_cells(partition, responses, settings, num_partitions),
            partition,
        ),
        from_arrow_schema(_CELL_ASSIGNMENT_SCHEMA),
    )


def _partition_shingle_sets(
    partition: pa.Table, settings: JaccardSettings
) -> list[np.ndarray]:
    chunks = partition["text"].chunks
    return [
        shingles
        for texts in chunks
        for shingles in shingle_sets(texts, settings.shingle_words)
    ]


def _aggregate_shingle_counts(
    hashes: np.ndarray, counts: np.ndarray | int, node_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct hashes, their total counts and minimum node ids, and inverse indices."""
    distinct_hashes, inverse = np.unique(hashes, return_inverse=True)
    totals = np.zeros(len(distinct_hashes), np.int64)
    min_nodes = np.full(len(distinct_hashes), np.iinfo(np.int64).max)
    np.add.at(totals, inverse, counts)
    np.minimum.at(min_nodes, inverse, node_ids)
    return distinct_hashes, totals, min_nodes, inverse


def _build_frequency_requests(
    partition: pa.Table, settings: JaccardSettings, num_partitions: int
) -> pa.Table:
    sets = _partition_shingle_sets(partition, settings)
    node_ids = np.repeat(
        partition["node"].to_numpy(), [len(shingles) for shingles in sets]
    )
    hashes, counts, min_nodes, _ = _aggregate_shingle_counts(
        np.concatenate(sets), 1, node_ids
    )
    destinations = hash_partition(hashes, num_partitions)
    requests = pack_by_partition(
        hashes=(destinations, hashes),
        counts=(destinations, counts.astype(np.int32)),
        leaders=(destinations, min_nodes),
    )
    return pa.table(requests).append_column(
        "asker", pa.repeat(partition["part"][0], requests.num_rows)
    )


def _build_frequency_responses(requests: pa.Table) -> pa.Table:
    """Return the node count and minimum node id for each requested shingle."""
    _, counts, min_nodes, inverse = _aggregate_shingle_counts(
        unpack_values(requests["hashes"], np.uint64),
        unpack_values(requests["counts"], np.int32).astype(np.int64),
        unpack_values(requests["leaders"], np.int64),
    )
    lengths = [packed.as_buffer().size // 8 for packed in requests["hashes"]]
    destinations = np.repeat(requests["asker"].to_numpy(), lengths)
    responses = pack_by_partition(
        counts=(destinations, counts[inverse].astype(np.float32)),
        leaders=(destinations, min_nodes[inverse]),
    )
    responder = pa.repeat(requests["part"][0], responses.num_rows)
    return pa.table(responses).append_column("answerer", responder)


def _select_prefix_cells(
    partition: pa.Table,
    responses: pa.Table,
    settings: JaccardSettings,
    num_partitions: int,
) -> pa.Table:
    sets = _partition_shingle_sets(partition, settings)
    distinct_hashes, inverse = np.unique(np.concatenate(sets), return_inverse=True)
    response_indices = np.empty(len(distinct_hashes), np.int64)
    response_indices[
        partition_sort_order(hash_partition(distinct_hashes, num_partitions))
    ] = np.arange(len(distinct_hashes))
    responses = responses.sort_by("answerer")
    counts = unpack_values(responses["counts"], np.float32)
    min_nodes = unpack_values(responses["leaders"], np.int64)

    sizes = [len(shingles) for shingles in sets]
    typicality, shared, cells = [], [], []
    for shingles, indices in zip(
        sets, np.split(response_indices[inverse], np.cumsum(sizes))
    ):
        # Sets are sorted by hash, so a stable sort breaks frequency ties consistently across nodes.
        by_frequency = indices[np.argsort(counts[indices], kind="stable")]
        prefix = by_frequency[
            : len(shingles) - required_overlap(len(shingles), settings.ratio) + 1
        ]
        cells.append(np.unique(min_nodes[prefix[counts[prefix] > 1]]))
        shared.append(
            shingles[counts[indices] > 1].tobytes() if len(cells[-1]) else b""
        )
        typicality.append(np.log(counts[indices]).sum().item() / max(len(shingles), 1))
    n_shared = [len(hashes) // 8 for hashes in shared]
    columns = [
        partition["node"],
        partition["copies"],
        sizes,
        n_shared,
        typicality,
        shared,
        cells,
    ]
    return pa.table(columns, schema=_CELL_ASSIGNMENT_SCHEMA)


def _build_cell_entries(placed: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return one row per node and cell where it may match; ``blocks`` is set for oversized cells.

    Pruning uses an upper bound on a set's similarity, which assumes that the cell's smallest set
    contains every shingle that the set shares with any other node.
    """
    load_sql = f"greatest(1 / {settings.block_documents}, n_shingles / {settings.block_shingles})"
    entries = placed.selectExpr(
        "node",
        "explode(cells) AS cell",
        f"{load_sql} AS load",
        "typicality",
        "n_shingles",
        "n_shared",
    )
    oversized_cells = (
        entries.groupBy("cell")
        .agg(F.sum("load").alias("blocks"), F.min("n_shingles").alias("smallest"))
        .where("blocks > 1")
    )
    max_overlap = col("n_shared")
    min_union = expr("n_shingles + smallest - n_shared")
    may_match = (
        max_overlap * settings.ratio.denominator >= min_union * settings.ratio.numerator
    )
    return (
        join_lookup(entries, oversized_cells, ["cell"], "left")
        .where(isnull("blocks") | may_match)
        .selectExpr(
            "node", "cell", "bigint(NULL) AS cluster", "load", "typicality", "blocks"
        )
    )


def _find_cell_edges(
    entries: DataFrame, placed: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find the edges within each cell, excluding those inside its largest cluster."""
    return (
        tiles(entries, col("load"))
        .select(*TILE_KEY, "block", "node")
        .join(placed.hint("merge"), "node")
        .groupBy(*TILE_KEY)
        .applyInArrow(
            lambda tile: release_memory_if_large(
                _find_tile_edges(tile, threshold), tile
            ),
            TILE_EDGES_SCHEMA,
        )
    )


def _find_spanning_edges(
    entries: DataFrame, placed: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find enough edges to produce the same connected components as the full edge set."""
    oversized_entries = entries.where("blocks > 1")
    if oversized_entries.isEmpty():
        return _find_cell_edges(entries, placed, threshold)

    rank = row_number().over(
        Window.partitionBy("cell").orderBy(desc("typicality"), "node")
    )
    pivots = oversized_entries.select("cell", "node", rank.alias("rank")).where(
        col("rank") <= PAGE_SIZE
    )
    entries = join_lookup(entries, pivots, ["cell", "node"], "left")
    is_deferred = expr("blocks > 1 AND rank IS NULL")
    initial_edges = _find_cell_edges(
        entries.withColumn("cluster", when(is_deferred, 0)), placed, threshold
    )
    initial_edges = materialize(initial_edges, "first-links")

    components = connected_components(initial_edges.select("node", "other"))
    deferred = entries.where(is_deferred).drop("cluster")
    deferred = join_lookup(
        deferred, components.toDF("node", "cluster"), ["node"], "left"
    )
    star_edges = components.select("node", "component", lit(0))
    return _find_cell_edges(deferred, placed, threshold).union(star_edges)


def _find_tile_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    indexed_rows, query_rows, same_block = split_tile_blocks(tile)
    left_rows = [indexed_rows[:0]]
    right_rows = [indexed_rows[:0]]
    if len(indexed_rows):
        sets = [
            np.frombuffer(packed, np.uint64) for packed in tile["shared"].to_pylist()
        ]
        sizes = tile["n_shingles"].to_numpy()
        shares_earlier_cell = _shared_earlier_cell_mask(tile)
        index = InvertedIndex([sets[row] for row in indexed_rows])
        for position, query in enumerate(query_rows):
            id_limit = position if same_block else len(indexed_rows)
            if shares_earlier_cell[query, indexed_rows[:id_limit]].all():
                continue
            min_overlap = int(required_overlap(sizes[query], threshold))
            matches, overlaps = index.search(sets[query], min_overlap, id_limit)
            candidates = indexed_rows[matches]
            union_sizes = sizes[query] + sizes[candidates] - overlaps
            is_similar = (
                overlaps * threshold.denominator >= union_sizes * threshold.numerator
            )
            right_rows.append(
                candidates[is_similar & ~shares_earlier_cell[query, candidates]]
            )
            left_rows.append(np.full(len(right_rows[-1]), query))
    return tile_links(tile, np.concatenate(left_rows), np.concatenate(right_rows))


def _shared_earlier_cell_mask(tile: pa.Table) -> np.ndarray:
    """Return a mask of row pairs that also share a lower-numbered cell and are counted there."""
    current_cell = tile["cell"][0].as_py()
    rows_by_cell: dict[int, list[int]] = {}
    for row, cells in enumerate(tile["cells"].to_pylist()):
        for cell in cells:
            if cell < current_cell:
                rows_by_cell.setdefault(cell, []).append(row)
    mask = np.zeros((tile.num_rows, tile.num_rows), bool)
    for rows in rows_by_cell.values():
        mask[np.ix_(rows, rows)] = True
    return mask
