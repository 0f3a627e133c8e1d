"""Find near-duplicate embeddings by cosine similarity, using binary codes to select candidates.

Vectors are encoded map-side, and the codes of exact duplicates collapse into one node. Several LSH
tables each bucket the nodes into cells by a few bits of their codes; the number of tables is
derived from the caller's accepted false negative rate. Within a cell, the codes alone give a
similarity estimate and an upper confidence bound for each pair. Vectors are fetched from the input
only for pairs whose bound meets the threshold, and those pairs are verified in double precision.
As a result, no pair below the threshold is ever linked, no vector is materialized, and most vectors
are never shuffled to a cell.

Very large groups of near-duplicates skip pairwise comparison. By the triangle inequality, vectors
within half the threshold angle of the same centroid are all linked, and are counted as a cluster.
The centroids come from a bounded sample; they affect only performance, not which pairs are linked.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count_distinct,
    lit,
    pmod,
    posexplode,
    size,
    xxhash64,
)

from tallymill.llm.batches import unpack_values
from tallymill.llm.binary_codes import Codebook
from tallymill.llm.frames import join_lookup, column, filter_by_id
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
from tallymill.workspace import materialize, materialized, temporary_tables

_ENCODED_SCHEMA = (
    "id bigint, digest binary, code binary, factors binary, length int, cluster int"
)
_CANDIDATE_COLUMNS = [*TILE_KEY, "block", "table", "node", "cluster"]
_EXACT_ROWS = 128

# Target sample size, minimum sampled near-duplicates per centroid, and maximum centroid count.
_SAMPLE_ROWS = 4096
_MIN_SAMPLED_COPIES = 4
_MAX_CENTROIDS = 64


@dataclass(frozen=True)
class EmbeddingSettings:
    """Settings for embedding deduplication.

    ``miss_chance`` is the approximate false negative rate for pairs exactly at ``threshold``, and
    the rate drops quickly for more similar pairs. ``code_bits`` is raised to at least the vector
    dimension.
    """

    threshold: float = 0.9
    miss_chance: float = 1e-4
    code_bits: int = 256
    cell_rows: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_chance < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the miss chance in (0, 1)"
            )


def find_embedding_near_duplicates(
    embeddings: DataFrame,
    settings: EmbeddingSettings = EmbeddingSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link vectors whose cosine similarity meets the threshold, and return one row per integer id.

    The columns are ``vec_id``, ``n_links`` (number of directly linked vectors), ``component_id``
    (smallest id in the connected component) and ``kept`` (whether that is the vector's own id).

    Vectors that are null, empty or all zero, or contain a null or non-finite value, are never
    linked. Neither are vectors of different lengths. Rows with a null id are dropped. Rows sharing
    an id are treated as one vector; if they differ, the valid one with the largest fingerprint is
    used. Other columns are ignored, and empty input produces an empty result.
    """
    vectors = embeddings.select(
        column(id_col).cast("bigint").alias("id"), column(vector_col).alias("value")
    ).filter("id IS NOT NULL")
    valid_vectors = vectors.filter(
        "forall(value, x -> abs(x) < double('inf')) AND exists(value, x -> x != 0)"
    )
    with temporary_tables() as persist:
        groups = persist(_find_duplicate_groups(valid_vectors, settings), "groups")
    return (
        vectors.select("id")
        .distinct()
        .join(groups, "id", "left")
        .selectExpr(
            "id AS vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, id) AS component_id",
            "coalesce(component_id, id) = id AS kept",
        )
    )


def required_hash_tables(
    key_bits: int, code_bits: int, cosine: float, miss_chance: float
) -> int:
    """Return how many hash tables keep the miss rate at ``cosine`` within ``miss_chance``.

    Each table is keyed on ``key_bits`` randomly sampled code bits.
    """
    flip_prob = math.acos(cosine) / math.pi
    # Probability of each Hamming distance, and of a key collision at that distance.
    distance_probs = np.ones(1)
    for _ in range(code_bits):
        distance_probs = np.convolve(distance_probs, [1 - flip_prob, flip_prob])
    collision_probs = np.linspace(1, 0, code_bits + 1) ** key_bits
    num_tables = 0
    while distance_probs.sum() > miss_chance:
        distance_probs = distance_probs * (1 - collision_probs)
        num_tables = num_tables + 1
    return num_tables


def _find_duplicate_groups(
    valid_vectors: DataFrame, settings: EmbeddingSettings
) -> DataFrame:
    hashed = with_digest(valid_vectors)
    distinct_vectors = hashed.drop("id").dropDuplicates(["digest"])
    count, dimensions = hashed.agg(
        count_distinct("digest"), F.max(size("value"))
    ).first()
    in_sample = pmod(xxhash64("digest"), lit(max(count, 1))) < _SAMPLE_ROWS
    sample = distinct_vectors.filter(in_sample).toArrow().sort_by("digest")["value"]
    search = _Search(settings, count, dimensions or 1, sample)

    with materialized(
        hashed.mapInArrow(search.encode, _ENCODED_SCHEMA), "codes"
    ) as encoded:
        deduplicated = group_exact_duplicates(encoded)
    candidates = materialize(
        _find_candidate_entries(deduplicated.nodes, search, settings), "wanted"
    )
    candidate_vectors = filter_by_id(
        distinct_vectors, "digest", candidates.select("digest").distinct(), keep=True
    )
    edges = (
        candidates.join(candidate_vectors.hint("merge"), "digest")
        .drop("digest")
        .groupBy(*TILE_KEY)
        .applyInArrow(lambda tile: search.exact_links(tile), TILE_EDGES_SCHEMA)
    )
    return assign_components(
        deduplicated, edges.union(_build_cluster_edges(deduplicated.nodes))
    )


def _find_candidate_entries(
    nodes: DataFrame, search: "_Search", settings: EmbeddingSettings
) -> DataFrame:
    """Return the nodes in each tile that belong to a candidate pair, based on codes alone."""
    keys = arrow_udf(lambda codes: search.table_keys(codes), "array<bigint>")("code")
    entries = (
        nodes.select("*", posexplode(keys).alias("table", "key"))
        .withColumn("cell", xxhash64("length", "table", "key"))
        .select("cell", "table", "node", "cluster", "code", "factors")
    )
    tiled = tiles(entries, lit(0.5 / settings.cell_rows))
    return (
        tiled.groupBy(*TILE_KEY)
        .applyInArrow(
            lambda tile: search.wanted_rows(tile),
            tiled.select(*_CANDIDATE_COLUMNS).schema,
        )
        .join(nodes.drop("cluster", "length").hint("merge"), "node")
    )


def _build_cluster_edges(nodes: DataFrame) -> DataFrame:
    """Build ``TILE_EDGES_SCHEMA`` rows for the clusters, each of which is a clique."""
    members = nodes.select("node", "cluster", "copies").dropna()
    clusters = members.groupBy("cluster").agg(
        F.min("node").alias("other"), F.sum("copies").alias("rows")
    )
    return join_lookup(members, clusters, ["cluster"]).selectExpr(
        "node", "other", "rows - copies"
    )


class _Search:
    """Holds the rotations and hash tables for one run, with the executor steps that use them."""

    def __init__(
        self,
        settings: EmbeddingSettings,
        count: int,
        dimensions: int,
        sample: pa.ChunkedArray,
    ):
        code_bits = 8 * math.ceil(max(settings.code_bits, dimensions) / 8)
        key_bits = math.ceil(math.log2(max(1, count / settings.cell_rows)))
        # Split the false negative budget evenly between the hash tables and the confidence bound.
        num_tables = required_hash_tables(
            key_bits, 2 * code_bits, settings.threshold, settings.miss_chance / 2
        )
        self._confidence = -NormalDist().inv_cdf(settings.miss_chance / 2)
        self._threshold = settings.threshold
        self._codebook = Codebook(dimensions, code_bits, settings.seed)
        rng = np.random.default_rng([settings.seed, 1])
        self._key_places = rng.integers(2 * code_bits, size=(num_tables, key_bits))
        self._centres = self._find_centres(
            _l2_normalize(self._matrix(sample.combine_chunks()))
        )

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each vector's binary codes, correction factors and cluster."""
        for batch in batches:
            unit_vectors = _l2_normalize(self._matrix(batch["value"]))
            lengths = pc.list_value_length(batch["value"]).to_numpy()
            codes, factors = self._codebook.encode(unit_vectors)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "digest": batch["digest"],
                    "code": [row.tobytes() for row in np.packbits(codes, axis=1)],
                    "factors": [row.tobytes() for row in factors],
                    "length": lengths,
                    "cluster": self._clusters(unit_vectors, lengths),
                }
            )

    def table_keys(self, packed_codes: pa.Array) -> pa.Array:
        """Return each packed code's key in every hash table."""
        return pa.array(
            list(self._keys(self._bits(packed_codes))), pa.list_(pa.int64())
        )

    def wanted_rows(self, tile: pa.Table) -> pa.Table:
        """Filter a tile of codes to the rows in candidate pairs that need exact verification."""
        is_candidate = np.zeros(tile.num_rows, bool)
        is_candidate[np.concatenate(self._doubtful_pairs(tile))] = True
        return tile.select(_CANDIDATE_COLUMNS).filter(is_candidate)

    def exact_links(self, tile: pa.Table) -> pa.Table:
        """Verify a tile's candidate pairs against their full vectors and return the edges."""
        vectors = self._matrix(tile["value"].combine_chunks())
        left, right = self._doubtful_pairs(tile)
        squared_norms = (vectors * vectors).sum(axis=1)
        dot_products = np.empty(len(left))
        # Pairs are sorted by left row, so each chunk of rows takes one matrix multiplication.
        for start in range(0, tile.num_rows, _EXACT_ROWS):
            pairs = slice(*np.searchsorted(left, [start, start + _EXACT_ROWS]))
            right_rows, inverse = np.unique(right[pairs], return_inverse=True)
            chunk_products = (
                vectors[start : start + _EXACT_ROWS] @ vectors[right_rows].T
            )
            dot_products[pairs] = chunk_products[left[pairs] - start, inverse]
        is_similar = (
            dot_products / np.sqrt(squared_norms[left] * squared_norms[right])
            >= self._threshold
        )
        return tile_links(tile, left[is_similar], right[is_similar])

    def _doubtful_pairs(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs whose upper confidence bound meets the threshold.

        Pairs that share a cluster or collide in an earlier hash table are excluded.
        """
        codes = self._bits(tile["code"])
        factors = unpack_values(tile["factors"], np.float32).reshape(-1, 2)
        left_block, right_block, same_block = split_tile_blocks(tile)
        codebook = self._codebook
        estimates = (
            codebook.decode(codes[left_block], factors[left_block], 0)
            @ codebook.decode(codes[right_block], factors[right_block], 1).T
        )
        max_margin = self._confidence * codebook.deviation(
            *factors.min(axis=0), self._threshold
        )
        row_idx, col_idx = np.divmod(
            np.flatnonzero(estimates >= self._threshold - max_margin), len(right_block)
        )
        left = left_block[row_idx]
        right = right_block[col_idx]
        nodes = tile["node"].to_numpy()
        clusters = tile["cluster"].fill_null(-1).to_numpy()
        no_shared_cluster = (clusters[left] < 0) | (clusters[left] != clusters[right])
        # A node's side of the pair must not depend on input row order.
        selected = np.flatnonzero(
            no_shared_cluster & (nodes[left] < nodes[right])
            if same_block
            else no_shared_cluster
        )
        for keys in self._keys(codes).T[: tile["table"][0].as_py()]:
            selected = selected[keys[left[selected]] != keys[right[selected]]]

        left = left[selected]
        right = right[selected]
        estimates = estimates[row_idx[selected], col_idx[selected]]
        std_errors = codebook.deviation(
            factors[left, 0], factors[right, 1], self._threshold
        )
        is_candidate = estimates + self._confidence * std_errors >= self._threshold
        return left[is_candidate], right[is_candidate]

    def _find_centres(self, sample: np.ndarray) -> list[np.ndarray]:
        """Return the normalized centroids of the sample's largest near-duplicate groups."""
        sample_f32 = sample.astype(np.float32)
        adjacency = sample_f32 @ sample_f32.T >= self._threshold
        centroids = []
        neighbor_counts = adjacency.sum(axis=1)
        while (
            len(centroids) < _MAX_CENTROIDS
            and neighbor_counts.max(initial=0) >= _MIN_SAMPLED_COPIES
        ):
            in_group = adjacency[neighbor_counts.argmax()]
            centroids.append(
                _l2_normalize(sample[in_group].sum(axis=0, keepdims=True))[0]
            )
            neighbor_counts[in_group] = 0
        return centroids

    def _clusters(self, unit_vectors: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Assign each full-length vector to the first centroid within half the threshold angle.

        A small margin guards against rounding errors. Unassigned vectors get a null cluster.
        """
        min_cosine = math.cos(math.acos(self._threshold) / 2) + 1e-9
        clusters = np.full(len(unit_vectors), -1, np.int32)
        for cluster_id, centroid in enumerate(self._centres):
            clusters[(clusters < 0) & (unit_vectors @ centroid >= min_cosine)] = (
                cluster_id
            )
        return pa.array(
            clusters, mask=(clusters < 0) | (lengths < self._codebook.dimensions)
        )

    def _bits(self, packed_codes: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return np.unpackbits(unpack_values(packed_codes, np.uint8)).reshape(
            -1, 2 * self._codebook.bits
        )

    def _keys(self, codes: np.ndarray) -> np.ndarray:
        return codes[:, self._key_places] @ (1 << np.arange(self._key_places.shape[1]))

    def _matrix(self, vectors: pa.ListArray) -> np.ndarray:
        """Stack vectors as zero-padded rows, each scaled by a power of two to avoid overflow."""
        lengths = pc.list_value_length(vectors).to_numpy()
        matrix = np.zeros((len(vectors), self._codebook.dimensions))
        has_value = np.arange(matrix.shape[1]) < lengths[:, None]
        matrix[has_value] = vectors.flatten().to_numpy(zero_copy_only=False)
        return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
