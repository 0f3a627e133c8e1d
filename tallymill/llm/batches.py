"""Helpers for tasks that work on Arrow batches."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use roughly 20 times as much memory as the input text.
SLICE_BYTES = 1 << 20


class WordBatch(NamedTuple):
    """The words of a text batch in order, each as a ``vocabulary`` index and a source row index."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def split_words(texts: pa.Array) -> WordBatch:
    """Tokenize texts on ASCII whitespace. Null texts produce no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    encoded = tokens.dictionary_encode()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    row_indices = pc.list_parent_indices(token_lists).to_numpy()
    return WordBatch(
        encoded.dictionary,
        encoded.indices.to_numpy()[non_empty],
        row_indices[non_empty],
    )


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield contiguous row slices that exceed ``target_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    return iter_run_slices((np.cumsum(sizes) - sizes) // target_bytes)


def slice_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`iter_text_slices` to its ``text`` column."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], target_bytes):
            yield batch[row_slice]
    batch = None
    release_unused_memory()


def release_unused_memory() -> None:
    """Release freed memory to the OS. Workers outlive their tasks and would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def release_memory_if_large(result: pa.Table, group: pa.Table) -> pa.Table:
    """Return ``result``, first calling :func:`release_unused_memory` if ``group`` is large."""
    if group.nbytes > SLICE_BYTES:
        release_unused_memory()
    return result


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of equal values."""
    return (
        slice(*bounds)
        for bounds in pairwise([*find_run_starts(values).tolist(), len(values)])
    )


def pack_by_partition(**columns: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    """Pack numeric values by target partition to avoid shuffling one row per value.

    Each argument is a ``(partition_ids, values)`` pair. The result has one row per partition, with
    its ID in ``part`` and one binary column per argument holding its values in input order.
    """
    sorted_cols = {}
    for name, (partition_ids, values) in columns.items():
        order = partition_sort_order(partition_ids)
        sorted_cols[name] = (partition_ids[order].astype(np.int64), values[order])
    unique_ids = np.unique(
        np.concatenate([ids[find_run_starts(ids)] for ids, _ in sorted_cols.values()])
    )
    arrays = {"part": pa.array(unique_ids)}
    for name, (partition_ids, values) in sorted_cols.items():
        offsets = (
            np.append(np.searchsorted(partition_ids, unique_ids), len(partition_ids))
            * values.itemsize
        )
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(values.tobytes()),
        ]
        arrays[name] = pa.Array.from_buffers(pa.binary(), len(unique_ids), buffers)
    return pa.record_batch(arrays)


def packed_schema(*names: str) -> str:
    """Return the DDL schema that :func:`pack_by_partition` produces for these column names."""
    return ", ".join(["part bigint", *(f"{name} binary" for name in names)])


def partition_sort_order(partition_ids: np.ndarray) -> np.ndarray:
    """Return the stable sort indices that :func:`pack_by_partition` uses to order values."""
    return np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )


def unpack_values(packed: pa.ChunkedArray, dtype: np.typing.DTypeLike) -> np.ndarray:
    """Decode a binary column produced by :func:`pack_by_partition` into a flat array."""
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)
