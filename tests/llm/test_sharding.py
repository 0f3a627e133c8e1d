"""Tests for balanced shards, contiguous positions and minimal data movement on rebalance."""

import pytest

from tallymill.errors import TableError
from tallymill.llm.sharding import (
    SlotMapStore,
    assign_shards,
    assign_shard_positions,
    rebalance,
    write_shards,
)
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support.frames import collect_sorted

TEXTS = [generate_text(n % 1500, 5 + n % 1500 % 40) for n in range(2000)]


@pytest.fixture
def store(spark, tmp_path):
    return SlotMapStore(spark, str(tmp_path / "maps"))


def place(df, slot_map):
    assignments = assign_shard_positions(
        assign_shards(df, slot_map), slot_map
    ).toPandas()
    for _, positions in assignments.groupby("shard")["position"]:
        assert sorted(positions) == list(range(len(positions)))
    return assignments


def shard_bytes(assignments):
    return (
        (assignments["text"].fillna("").str.len() + 1)
        .groupby(assignments["shard"])
        .sum()
    )


def test_shards_are_balanced_and_duplicate_texts_are_colocated(spark, store):
    df = documents(spark, TEXTS)
    slot_map = rebalance(df, store, 8)
    assignments = place(df, slot_map)
    assert shard_bytes(assignments).tolist() == slot_map.shard_bytes()
    assert max(slot_map.shard_bytes()) < 1.01 * min(slot_map.shard_bytes())
    assert assignments.groupby("text")["shard"].nunique().max() == 1
    repartitioned = place(df.repartition(1), slot_map)
    assert sorted(repartitioned.itertuples(index=False)) == sorted(
        assignments.itertuples(index=False)
    )


def test_hot_key_is_spread_across_shards(spark, store):
    df = documents(spark, TEXTS + [TEXTS[30]] * 1000)
    slot_map = rebalance(df, store, 8)
    sizes = shard_bytes(place(df, slot_map))
    assert len(slot_map.spread) == 1
    assert sizes.max() < 1.02 * sizes.mean()


def test_rebalance_updates_stored_slot_map_incrementally(spark, store):
    df = documents(spark, TEXTS)
    initial = rebalance(df, store, 8)
    assert rebalance(df, store, 8) == initial == store.read()

    scaled_up = rebalance(df, store, 9)
    moved_slots = scaled_up.moved_since(initial)
    total_bytes = sum(initial.slot_bytes)
    assert {scaled_up.owners[slot] for slot in moved_slots} == {8}
    assert sum(scaled_up.slot_bytes[slot] for slot in moved_slots) == pytest.approx(
        total_bytes / 9, rel=0.02
    )

    scaled_down = rebalance(df, store, 7)
    assert {scaled_up.owners[slot] for slot in scaled_down.moved_since(scaled_up)} == {
        7,
        8,
    }
    assert scaled_down.shard_bytes() == pytest.approx([total_bytes / 7] * 7, rel=0.02)
    assert [store.read(version) for version in (1, 2, 3)] == [
        initial,
        scaled_up,
        scaled_down,
    ]
    with pytest.raises(TableError):
        store.publish(scaled_up)


def test_assigns_all_edge_case_rows_to_shards(spark, store):
    rows = [(None, None), (None, ""), (1, "same"), (1, "same"), (2, "x" * 1_000_000)]
    df = with_conflicting_columns(
        documents(spark, rows + [(n, None) for n in range(3, 200)])
    )
    assignments = place(df, rebalance(df, store, 3))
    assert len(assignments) == 202
    assert sorted(assignments.columns) == sorted([*df.columns, "virtual_slot"])
    assert set(assignments["odd.name"]) == set(assignments["lane"]) == {"extra"}


def test_empty_input(spark, store):
    empty_df = documents(spark, [])
    slot_map = rebalance(empty_df, store, 4)
    assert set(slot_map.owners) == {0, 1, 2, 3}
    assert place(empty_df, slot_map).empty


def test_written_shards_contain_all_rows(spark, store, tmp_path):
    df = documents(spark, TEXTS[:100])
    sharded_df = assign_shards(df, rebalance(df, store, 2, slots=16))
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "shards")), *sharded_df.columns
    ) == collect_sorted(sharded_df)
