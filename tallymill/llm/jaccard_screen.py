"""Cheaply prefilter documents that provably have no near duplicate.

A set of n shingles with similarity at least t to another shares at least t * n of them. A document
with more than (1 - t) * n globally unique shingles therefore has no match. To find that many, it is
enough to check the *witnesses*: the shingles in a fixed fraction of the hash range, somewhat larger
than 1 - t. The filter is exact, and any document it cannot rule out goes on to the full search.

Only witnesses are shuffled, as packed arrays. They are deduplicated within each input slice, so a
passage shared by a third of the corpus does not create a hot key.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.llm.batches import (
    release_memory_if_large,
    pack_by_partition,
    packed_schema,
    find_run_starts,
    slice_batches_by_text_size,
    unpack_values,
)
from tallymill.llm.shingles import hash_partition, shingle_sets

# With this margin, a document is ruled out once about 60% of its shingles are unique to it.
_WITNESS_MARGIN = Fraction(8, 5)

_SLICE_BYTES = 4 << 20
_COUNTS_DTYPE = np.dtype([("id", "<i8"), ("size", "<i4"), ("lone", "<i4")])


def screen(texts: DataFrame, width: int, threshold: Fraction, parts: int) -> DataFrame:
    """Return ``(id, n_rows, n_shingles, isolated)`` for each id in the ``(id, text)`` rows.

    The work is split into ``parts`` partitions. An id with multiple rows is never marked isolated.
    """
    return (
        texts.mapInArrow(
            partial(_emit_witnesses, width, threshold, parts),
            packed_schema("lone", "owners", "repeated", "tallies"),
        )
        .groupBy("part")
        .applyInArrow(
            lambda table: release_memory_if_large(
                _find_shared_witnesses(table, parts), table
            ),
            packed_schema("refuted", "tallies"),
        )
        .groupBy("part")
        .applyInArrow(
            lambda table: _judge(table, threshold),
            "id bigint, n_rows bigint, n_shingles bigint, isolated boolean",
        )
    )


def required_overlap(sizes: np.ndarray | int, threshold: Fraction) -> np.ndarray | int:
    """Return the minimum number of shingles a set of each size must share with any match."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def _emit_witnesses(
    width: int, threshold: Fraction, parts: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each slice's witnesses and per-document counts of those unique within the slice."""
    hash_cutoff = np.uint64(
        int(min(1, _WITNESS_MARGIN * (1 - threshold)) * (2**64 - 1))
    )
    for batch in slice_batches_by_text_size(batches, _SLICE_BYTES):
        ids, doc_shingles = batch["id"].to_numpy(), shingle_sets(batch["text"], width)
        witnesses = [
            shingles[: np.searchsorted(shingles, hash_cutoff)]
            for shingles in doc_shingles
        ]
        row_indices = np.repeat(
            np.arange(len(ids)), [len(doc_witnesses) for doc_witnesses in witnesses]
        )
        hashes = np.concatenate(witnesses)
        is_unique = _occurs_once(hashes)
        repeated = np.unique(hashes[~is_unique])

        counts = np.empty(len(ids), _COUNTS_DTYPE)
        counts["id"], counts["size"] = ids, [len(shingles) for shingles in doc_shingles]
        counts["lone"] = np.bincount(row_indices[is_unique], minlength=len(ids))
        partition_ids = hash_partition(hashes[is_unique], parts)
        yield pack_by_partition(
            lone=(partition_ids, hashes[is_unique]),
            owners=(partition_ids, ids[row_indices[is_unique]]),
            repeated=(hash_partition(repeated, parts), repeated),
            tallies=(hash_partition(ids, parts), counts),
        )


def _find_shared_witnesses(packed: pa.Table, parts: int) -> pa.Table:
    """Emit the document id of each slice-unique witness found in another slice; forward counts."""
    hashes = unpack_values(packed["lone"], np.uint64)
    doc_ids = unpack_values(packed["owners"], np.int64)
    is_unique = _occurs_once(
        np.concatenate([hashes, unpack_values(packed["repeated"], np.uint64)])
    )
    shared_doc_ids = doc_ids[~is_unique[: len(hashes)]]
    counts = unpack_values(packed["tallies"], _COUNTS_DTYPE)
    return pa.table(
        pack_by_partition(
            refuted=(hash_partition(shared_doc_ids, parts), shared_doc_ids),
            tallies=(hash_partition(counts["id"], parts), counts),
        )
    )


def _judge(packed: pa.Table, threshold: Fraction) -> pa.Table:
    counts = unpack_values(packed["tallies"], _COUNTS_DTYPE)
    ids, first_indices, n_rows = np.unique(
        counts["id"], return_index=True, return_counts=True
    )
    shared_indices = np.searchsorted(ids, unpack_values(packed["refuted"], np.int64))
    n_unique = counts["lone"][first_indices] - np.bincount(
        shared_indices, minlength=len(ids)
    )
    sizes = counts["size"][first_indices].astype(np.int64)
    cannot_match = (sizes == 0) | (
        sizes - n_unique < required_overlap(sizes, threshold)
    )
    return pa.table(
        {
            "id": ids,
            "n_rows": n_rows,
            "n_shingles": sizes,
            "isolated": cannot_match & (n_rows == 1),
        }
    )


def _occurs_once(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    starts = find_run_starts(values[order])
    is_unique = np.zeros(len(values), bool)
    is_unique[order[starts[np.diff(starts, append=len(values)) == 1]]] = True
    return is_unique
