"""Assign records to size-balanced shards using a fixed number of virtual slots.

A record's slot is derived from a hash of its text, so identical texts are colocated and adding
shards never changes a record's slot. A small, versioned slot map assigns each slot to a shard.
Rebalancing updates that map, and only reassigned slots need to be rewritten. Assignment requires
one aggregation producing at most one row per slot, and does not shuffle the records.

If duplicates of one text cause so much skew that no map can balance the shards, their slot is
salted (listed in ``spread``): its records are redistributed across slots by a hash of text and id.
"""

import heapq
import json
import math
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallymill.errors import TableError
from tallymill.functions.quoting import literal_list
from tallymill.llm.frames import column
from tallymill.sources.filesystem import HadoopPath

VIRTUAL_SLOTS = 4096

_SLOT_MAP_FILE_PATTERN = re.compile(r"slot-map-(\d+)\.json")


@dataclass(frozen=True)
class SlotMap:
    """Slot-to-shard assignments, salted slots, and per-slot byte and row counts."""

    version: int
    shards: int
    owners: list[int]
    spread: list[int]
    slot_bytes: list[int]
    slot_rows: list[int]

    def shard_bytes(self) -> list[int]:
        """Return the size of each shard in bytes."""
        return [
            int(size) for size in np.bincount(self.owners, self.slot_bytes, self.shards)
        ]

    def moved_since(self, previous: "SlotMap") -> list[int]:
        """Return the slots whose shard assignment differs from ``previous``."""
        return np.flatnonzero(np.not_equal(self.owners, previous.owners)).tolist()


class SlotMapStore:
    """Versioned slot map storage, with one small, immutable file per version."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def read(self, version: int | None = None) -> SlotMap | None:
        """Read the given version, defaulting to the latest (None if the store is empty)."""
        if version is None:
            matches = map(
                _SLOT_MAP_FILE_PATTERN.fullmatch,
                HadoopPath(self._spark, self._folder).names(),
            )
            version = max((int(match[1]) for match in matches if match), default=None)
        return (
            None
            if version is None
            else SlotMap(**json.loads(self._file(version).read_text()))
        )

    def publish(self, slot_map: SlotMap) -> None:
        """Add a version, unless another writer got there first."""
        if not self._file(slot_map.version).publish_text(json.dumps(asdict(slot_map))):
            raise TableError(f"{self._folder} already has version {slot_map.version}")

    def _file(self, version: int) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._folder}/slot-map-{version:06d}.json")


def record_bytes(text: Column) -> Column:
    """Return the UTF-8 byte length of the text plus one separator byte, or 1 for null."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + 1


def rebalance(
    records: DataFrame,
    store: SlotMapStore,
    num_shards: int,
    slots: int = VIRTUAL_SLOTS,
    tolerance: float = 0.02,
    id_col: str = "doc_id",
    text_col: str = "text",
    size_col: str | None = None,
) -> SlotMap:
    """Update the stored slot map for the given records and shard count, and return it.

    ``slots`` sets the slot count of the first version; later versions inherit it. Slots are
    reassigned only until every shard is within ``tolerance`` of the mean size, and no version is
    published if nothing changes. Rows with the same id and text cannot be split up, so a group of
    them larger than a shard leaves the shards skewed.

    With ``size_col``, a digest can replace the text, both here and in the other functions.
    """
    current_map = store.read()
    slots = len(current_map.owners) if current_map else slots
    if not 1 <= num_shards <= slots:
        raise ValueError(f"the number of shards must lie between 1 and {slots}")

    def build_slot_map(salted_slots: list[int]) -> SlotMap:
        slot = _virtual_slot(slots, salted_slots, column(id_col), column(text_col))
        size = column(size_col) if size_col else record_bytes(column(text_col))
        slot_bytes, slot_rows = _sum_by_index(records, slot, slots, size, lit(1))
        owners = _rebalance_slots(
            current_map.owners if current_map else [num_shards] * slots,
            slot_bytes,
            num_shards,
            tolerance,
        )
        return SlotMap(
            1, num_shards, owners, salted_slots, slot_bytes.tolist(), slot_rows.tolist()
        )

    new_map = build_slot_map(current_map.spread if current_map else [])
    mean_shard_bytes = sum(new_map.slot_bytes) / num_shards
    if max(new_map.shard_bytes()) > (1 + tolerance) * mean_shard_bytes:
        skewed_slots = np.flatnonzero(
            np.greater(new_map.slot_bytes, tolerance * mean_shard_bytes)
        ).tolist()
        salted_map = build_slot_map(sorted({*new_map.spread, *skewed_slots}))
        new_map = min(
            new_map, salted_map, key=lambda candidate: max(candidate.shard_bytes())
        )
    if current_map:
        moved_slots = new_map.moved_since(current_map)
        if (num_shards, new_map.spread) == (
            current_map.shards,
            current_map.spread,
        ) and not moved_slots:
            return current_map
        new_map = replace(new_map, version=current_map.version + 1)
    store.publish(new_map)
    return new_map


def assign_shards(
    records: DataFrame,
    slot_map: SlotMap,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` columns, replacing any existing ones.

    All rows are retained, including duplicates. A null text or id is hashed like any other value.
    """
    slot = _virtual_slot(
        len(slot_map.owners), slot_map.spread, column(id_col), column(text_col)
    )
    with_slot_df = records.withColumn("virtual_slot", slot)
    return with_slot_df.withColumn(
        "shard", _lookup_by_index(slot_map.owners, col("virtual_slot"))
    )


def assign_shard_positions(
    sharded_df: DataFrame,
    slot_map: SlotMap,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a contiguous, zero-based ``position`` within each shard, ordered by slot.

    To avoid processing a whole shard in one task, each slot is split into buckets of roughly the
    mean slot size. Bucket row counts determine the offsets, and rows are numbered within a bucket
    by id and text hash. Rows with the same id and text get consecutive positions.
    """
    slot = col("virtual_slot")
    slot_rows = np.array(slot_map.slot_rows)
    buckets_per_slot = np.maximum(slot_rows // max(1, math.ceil(slot_rows.mean())), 1)
    text_hash = xxhash64(column(text_col))
    bucket_in_slot = pmod(
        F.hash(column(id_col), text_hash),
        _lookup_by_index(buckets_per_slot.tolist(), slot),
    )
    bucket = (
        _lookup_by_index(
            (np.cumsum(buckets_per_slot) - buckets_per_slot).tolist(), slot
        )
        + bucket_in_slot
    )
    (bucket_rows,) = _sum_by_index(sharded_df, bucket, buckets_per_slot.sum(), lit(1))

    shard_rows = [0] * slot_map.shards
    bucket_offsets = []
    for shard, count in zip(
        np.repeat(slot_map.owners, buckets_per_slot), bucket_rows.tolist()
    ):
        bucket_offsets.append(shard_rows[shard])
        shard_rows[shard] += count
    # Nest the input columns in a struct so their names cannot collide with the helper columns.
    bucketed_df = sharded_df.select(bucket, column(id_col), text_hash, struct("*"))
    row_number = F.row_number().over(
        Window.partitionBy("lane").orderBy("id", "text_hash")
    )
    position = (
        _lookup_by_index(bucket_offsets, col("lane")).cast("bigint") + row_number - 1
    )
    numbered_df = bucketed_df.toDF("lane", "id", "text_hash", "row").withColumn(
        "position", position
    )
    passthrough_cols = [
        name for name in sharded_df.columns if name.lower() != "position"
    ]
    return numbered_df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), "position"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write sharded records as Parquet, partitioned by ``shard`` and ``virtual_slot``."""
    rebalanced_df = sharded_df.hint("rebalance", "virtual_slot")
    rebalanced_df.write.partitionBy("shard", "virtual_slot").parquet(path)


def _virtual_slot(
    slots: int, salted_slots: Sequence[int], record_id: Column, text: Column
) -> Column:
    slot = pmod(xxhash64(text), lit(slots))
    if salted_slots:
        salted_slot = pmod(xxhash64(text, record_id), lit(slots))
        slot = when(slot.isin(*salted_slots), salted_slot).otherwise(slot)
    return slot.cast("int")


def _lookup_by_index(values: Sequence[int], index: Column) -> Column:
    return get(expr(f"array({literal_list(values)})"), index)


def _sum_by_index(
    records: DataFrame, index: Column, length: int, *measures: Column
) -> np.ndarray:
    """Sum each measure by ``index``, returning an array of shape ``(len(measures), length)``."""
    totals = np.zeros((len(measures), length), np.int64)
    for i, *sums in records.groupBy(index).agg(*map(F.sum, measures)).collect():
        totals[:, i] = sums
    return totals


def _rebalance_slots(
    previous_owners: Sequence[int],
    slot_bytes: np.ndarray,
    num_shards: int,
    tolerance: float,
) -> list[int]:
    """Assign orphaned slots to the least loaded shards, then move slots to reduce remaining skew."""
    owners = np.array(previous_owners)
    is_orphaned = owners >= num_shards
    loads = np.bincount(owners[~is_orphaned], slot_bytes[~is_orphaned], num_shards)
    load_heap = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(load_heap)
    for slot in sorted(np.flatnonzero(is_orphaned), key=lambda i: -slot_bytes[i]):
        load, shard = load_heap[0]
        # Assign empty slots round-robin so that future records are also distributed across shards.
        owners[slot] = shard if slot_bytes[slot] else slot % num_shards
        heapq.heapreplace(load_heap, (load + slot_bytes[slot], shard))

    loads = np.bincount(owners, slot_bytes, num_shards)
    while np.abs(loads - loads.mean()).max() > tolerance * loads.mean():
        source_shard = loads.argmax()
        target_shard = loads.argmin()
        load_gap = loads[source_shard] - loads[target_shard]
        candidate_slots = np.flatnonzero(
            (owners == source_shard) & (slot_bytes > 0) & (slot_bytes < load_gap)
        )
        if not len(candidate_slots):
            break
        bytes_to_move = min(
            loads[source_shard] - loads.mean(), loads.mean() - loads[target_shard]
        )
        slot = candidate_slots[
            np.abs(slot_bytes[candidate_slots] - bytes_to_move).argmin()
        ]
        owners[slot] = target_shard
        loads[source_shard] -= slot_bytes[slot]
        loads[target_shard] += slot_bytes[slot]
    return owners.tolist()
