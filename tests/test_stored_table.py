"""Tests for atomic writes to stored tables."""

import pytest
from pyspark.sql.functions import col, lit, raise_error

from tallymill.errors import TableError
from tallymill.sources import stored_table
from tallymill.sources.stored_table import StoredTable, publish
from tests.support.frames import frame, collect_sorted

COLUMN_TYPES = {"key": "string", "value": "int"}


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, f"{tmp_path}/table", COLUMN_TYPES, "key", "value DIV 10")


def rows(spark, **values):
    return frame(spark, "key string, value int", values.items())


def make_failing_df(spark):
    return spark.range(1).select(
        lit("a").alias("key"), raise_error("stopped").alias("value")
    )


def test_create_keeps_existing_rows(spark, table):
    table.create()
    assert table.read().dtypes == list(COLUMN_TYPES.items())
    assert table.read().isEmpty()
    table.upsert(rows(spark, a=1))
    table.create()
    assert collect_sorted(StoredTable.open(spark, table.path).read()) == [("a", 1)]


@pytest.mark.parametrize("pushed_keys", [0, 100], ids=["joined", "pushed down"])
def test_upsert_keeps_latest_value_across_partitions(
    spark, table, monkeypatch, pushed_keys
):
    monkeypatch.setattr(stored_table, "PUSHED_KEYS", pushed_keys)
    expected = {}
    for value, keys in zip([0, 1, 10, 20, 21, 0], ["abc", "bd", "de", "be", "adf", ""]):
        table.upsert(rows(spark, **dict.fromkeys(keys, value)))
        expected |= dict.fromkeys(keys, value)
        assert collect_sorted(table.read()) == sorted(expected.items())


def test_upsert_rewrites_only_affected_partitions(spark, table):
    def get_files_by_key():
        return dict(table.read().select("key", "_metadata.file_path").collect())

    table.replace(rows(spark, a=1, b=2, c=11, d=21))
    before = get_files_by_key()
    table.upsert(rows(spark, a=22))
    assert {key for key, file in get_files_by_key().items() if file == before[key]} == {
        "c"
    }
    assert [folder.rpartition("=")[2] for folder in table.unused_folders()] == [
        "0",
        "2",
    ]


def test_small_partitions_share_a_directory_until_updated(spark, table):
    expected = {f"k{n}": 0 for n in range(3_000)} | {"a": 10, "b": 20, "c": 30}
    for updates, num_dirs in [(expected, 2), ({"a": 21, "d": 40}, 4), ({"c": 41}, 3)]:
        table.upsert(rows(spark, **updates))
        expected = expected | updates
        assert collect_sorted(table.read()) == sorted(expected.items())
        assert (
            len({file.rpartition("/")[0] for file in table.read().inputFiles()})
            == num_dirs
        )


def test_small_upsert_does_not_shuffle_existing_rows(spark, table, monkeypatch):
    def capture_plan_and_write(merged_df, *partition_by):
        plans.append(merged_df._jdf.queryExecution().optimizedPlan().toString())
        return original_write(merged_df, *partition_by)

    table.replace(rows(spark, a=1, b=2))
    plans, original_write = [], table._write
    monkeypatch.setattr(table, "_write", capture_plan_and_write)
    table.upsert(rows(spark, a=3))
    plan_above_union, union_branches = plans[0].split("Union")
    assert (
        "Rebalance" not in plan_above_union + union_branches.split("LocalRelation")[1]
    )
    assert "Join" not in plans[0]


def test_failed_write_preserves_rows_and_side_tables(spark, table):
    table.replace(rows(spark, a=1), log=rows(spark, loads=1))
    for write_fn in (table.upsert, table.replace):
        with pytest.raises(Exception, match="stopped"):
            write_fn(make_failing_df(spark))
        with pytest.raises(Exception, match="stopped"):
            write_fn(
                rows(spark, a=2),
                log=make_failing_df(spark).withColumn(
                    "value", col("value").cast("int")
                ),
            )
    assert collect_sorted(table.read()) == [("a", 1)]
    assert collect_sorted(table.side_table("log")) == [("loads", 1)]


def test_reads_use_snapshot_isolation(spark, tmp_path):
    old_df = publish(rows(spark, a=1), str(tmp_path)).read()
    new_df = publish(rows(spark, b=2), str(tmp_path)).read()
    assert (collect_sorted(old_df), collect_sorted(new_df)) == ([("a", 1)], [("b", 2)])


def test_upsert_fails_if_concurrent_writer_commits_first(spark, table, monkeypatch):
    original_write = table._write

    def write_after_concurrent_commit(*args):
        StoredTable(spark, table.path, COLUMN_TYPES, "key", "value DIV 10").upsert(
            rows(spark, a=1)
        )
        return original_write(*args)

    monkeypatch.setattr(table, "_write", write_after_concurrent_commit)
    with pytest.raises(TableError, match="another writer"):
        table.upsert(rows(spark, b=2))
    assert collect_sorted(table.read()) == [("a", 1)]


def test_missing_table_or_mismatched_definition_raises(spark, table):
    with pytest.raises(TableError, match="no table"):
        StoredTable.open(spark, table.path)
    table.create()
    with pytest.raises(TableError, match="is defined as"):
        publish(spark.range(1), table.path)
