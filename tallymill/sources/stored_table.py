"""A partitioned Parquet table with atomic commits.

Plain Parquet supports neither upserts nor transactions, so writes are copy-on-write: affected
partitions go to a new directory, then a versioned commit file maps each partition to its directory.
A run that fails before committing leaves the table unchanged, readers see a consistent snapshot,
and every read is a plain scan. This module never deletes data directories.
"""

import json
from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from tallymill.errors import TableError
from tallymill.functions.quoting import identifier, is_in_sql
from tallymill.schemas import to_ddl
from tallymill.sources.filesystem import HadoopPath

# Maximum number of keys to push down as a scan filter, letting Parquet skip non-matching data.
PUSHED_KEYS = 1_000

_LABEL = "stored_partition"

# Misparsed dates create many tiny monthly partitions. New partitions with under _STRAY_ROWS rows
# and under 1/_STRAY_ROWS of the upsert's rows share a directory until each is next modified.
_STRAY_ROWS = 1_000
_STRAYS = "strays"

# Session config key that stores the mapping from temp view names to tables.
_VIEWS_SETTING = "tallymill.views"


class StoredTable:
    """A single-writer table at ``path`` with the given column ``types``.

    ``key`` is the primary key column. ``partition`` is a SQL expression that evaluates to a
    non-null integer, such as the row's month. Each partition is sorted by the key.

    A write may include side tables, such as a load log. They are fully overwritten in the same
    commit, so they are always consistent with the main table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        types: Mapping[str, str],
        key: str | None = None,
        partition: str | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self.types = dict(types)
        self.key = key
        self.partition = partition

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "StoredTable":
        """Open an existing table using its stored definition."""
        version, commit = _find_latest_commit(spark, str(path))
        if not version:
            raise TableError(f"no table at {path}")
        return cls(spark, path, **commit["definition"])

    def create(self) -> None:
        """Create an empty table if none exists. An existing table is left unchanged."""
        version, commit = self._current()
        if not version:
            self._commit(version, commit, {})

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty if the table has not been created."""
        return self._scan(*self._current()[1]["partitions"].values())

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``rows``.

        ``rows`` should be a file scan so that Spark knows its size and can broadcast it when
        small, avoiding a shuffle of the table.
        """
        return self._narrow(self.read(), rows, self._key_filter(rows))

    def side_table(self, name: str) -> DataFrame | None:
        """Read the side table ``name``, or return None if it does not exist."""
        metadata = self._current()[1]["side_tables"].get(name)
        return metadata and self._scan(metadata["folder"], types=metadata["types"])

    def expose(self, name: str, columns: Sequence[str] = ()) -> None:
        """Register the table, or the selected ``columns``, as the temp view ``name``.

        The view is refreshed whenever this session commits to the table.
        """
        views = self._views() | {
            name: {"path": self._location(), "columns": list(columns)}
        }
        self.spark.conf.set(_VIEWS_SETTING, json.dumps(views))
        self._refresh_views()

    def replace(self, rows: DataFrame, **side_tables: DataFrame) -> None:
        """Overwrite the table with ``rows``, filling missing columns with null."""
        version, commit = self._current()
        labelled_df = self._gathered(
            _conform_to_schema(rows, self.types), self._label()
        )
        self._commit(
            version,
            commit | {"partitions": self._write_folders(labelled_df)},
            side_tables,
        )

    def upsert(self, rows: DataFrame, **side_tables: DataFrame) -> None:
        """Insert rows with new keys and overwrite rows with existing keys.

        Only partitions containing an old or new version of these rows are rewritten, and small
        upserts avoid shuffling the table. ``rows`` must have unique keys and should be a file scan
        because it is read several times.
        """
        version, commit = self._current()
        rows = _conform_to_schema(rows, self.types)
        partition_dirs = commit["partitions"]
        key_filter = self._key_filter(rows)
        row_versions_df = self._narrow(
            self._scan(*partition_dirs.values()), rows, key_filter
        ).union(rows)
        affected_counts = dict(row_versions_df.groupBy(self._label()).count().collect())
        stale_dirs = {
            partition_dirs[label] for label in partition_dirs.keys() & affected_counts
        }
        unchanged_dirs = {
            label: folder
            for label, folder in partition_dirs.items()
            if folder not in stale_dirs
        }

        min_rows = min(_STRAY_ROWS, sum(affected_counts.values()) / _STRAY_ROWS)
        small_partitions = {
            label
            for label in affected_counts.keys() - partition_dirs
            if affected_counts[label] < min_rows
        }
        small_partitions |= (
            partition_dirs.keys() - unchanged_dirs - affected_counts.keys()
        )
        label = when(self._label().isin(*small_partitions), _STRAYS).otherwise(
            self._label()
        )
        if key_filter:
            retained_df = (
                self._scan(*stale_dirs)
                .filter(f"NOT {key_filter}")
                .withColumn(_LABEL, label)
            )
            written_dirs = self._write_folders(
                self._gathered(rows, label).union(retained_df)
            )
        else:
            retained_df = self._scan(*stale_dirs).join(
                rows.select(self.key), self.key, "left_anti"
            )
            written_dirs = self._write_folders(
                self._gathered(rows.unionByName(retained_df), label)
            )

        if shared_dir := written_dirs.pop(_STRAYS, None):
            written_dirs |= dict.fromkeys(small_partitions, shared_dir)
        if not unchanged_dirs.keys().isdisjoint(written_dirs):
            raise TableError(
                f"the rows for {self.path} changed while they were being upserted"
            )
        self._commit(
            version, commit | {"partitions": unchanged_dirs | written_dirs}, side_tables
        )

    def set_side_tables(self, **side_tables: DataFrame) -> None:
        """Overwrite the given side tables without changing the main table's rows."""
        self._commit(*self._current(), side_tables)

    def unused_folders(self) -> list[str]:
        """List unreferenced directories, which can be deleted once no job reads or writes them."""
        commit = self._current()[1]
        side_table_dirs = (
            metadata["folder"] for metadata in commit["side_tables"].values()
        )
        used_dirs = {*commit["partitions"].values(), *side_table_dirs}
        unused_dirs = []
        for name in HadoopPath(self.spark, f"{self.path}/data").names():
            partition_dirs = set(self._partitions_in(f"data/{name}").values())
            if f"data/{name}" not in used_dirs:
                unused_dirs += (
                    partition_dirs - used_dirs
                    if partition_dirs & used_dirs
                    else [f"data/{name}"]
                )
        return sorted(f"{self.path}/{folder}" for folder in unused_dirs)

    def _current(self) -> tuple[int, dict]:
        definition = {"types": self.types, "key": self.key, "partition": self.partition}
        version, commit = _find_latest_commit(self.spark, self.path)
        if not version:
            return 0, {"definition": definition, "partitions": {}, "side_tables": {}}
        if commit["definition"] != definition:
            raise TableError(
                f"the table at {self.path} is defined as {commit['definition']}"
            )
        return version, commit

    def _commit(
        self, version: int, commit: dict, side_tables: Mapping[str, DataFrame]
    ) -> None:
        side_table_metadata = {
            name: {"folder": self._write(rows), "types": dict(rows.dtypes)}
            for name, rows in side_tables.items()
        }
        commit_json = json.dumps(
            commit | {"side_tables": commit["side_tables"] | side_table_metadata},
            indent=2,
        )
        if not _get_commit_path(self.spark, self.path, version + 1).publish_text(
            commit_json
        ):
            raise TableError(
                f"another writer changed the table at {self.path}; run the job again"
            )
        self._refresh_views()

    def _key_filter(self, rows: DataFrame) -> str | None:
        """Build a SQL predicate for the keys in ``rows``; return None above ``PUSHED_KEYS``."""
        keys = [key for (key,) in rows.select(self.key).take(PUSHED_KEYS + 1)]
        return (
            is_in_sql(identifier(self.key), keys) if len(keys) <= PUSHED_KEYS else None
        )

    def _narrow(
        self, stored_df: DataFrame, rows: DataFrame, key_filter: str | None
    ) -> DataFrame:
        if key_filter:
            return stored_df.filter(key_filter)
        return stored_df.join(rows.select(self.key), self.key, "left_semi").select(
            *stored_df.columns
        )

    def _label(self) -> Column:
        return expr(self.partition or "0").cast("string")

    def _gathered(self, rows: DataFrame, label: Column) -> DataFrame:
        """Add the partition label and rebalance, splitting large partitions and merging small ones."""
        labelled_df = rows.withColumn(_LABEL, label)
        return labelled_df.hint("rebalance", _LABEL) if self.partition else labelled_df

    def _write_folders(self, labelled_df: DataFrame) -> dict[str, str]:
        if not self.partition:
            return {"0": self._write(labelled_df.drop(_LABEL))}
        sorted_df = labelled_df.sortWithinPartitions(_LABEL, self.key)
        return self._partitions_in(self._write(sorted_df, _LABEL))

    def _write(self, rows: DataFrame, *partition_by: str) -> str:
        folder = f"data/{uuid4().hex}"
        rows.write.parquet(f"{self.path}/{folder}", partitionBy=list(partition_by))
        return folder

    def _partitions_in(self, folder: str) -> dict[str, str]:
        names = HadoopPath(self.spark, f"{self.path}/{folder}").names()
        partition_names = (name for name in names if name.startswith(f"{_LABEL}="))
        return {name.partition("=")[2]: f"{folder}/{name}" for name in partition_names}

    def _scan(self, *folders: str, types: Mapping[str, str] | None = None) -> DataFrame:
        types = types or self.types
        if not folders:
            return _conform_to_schema(self.spark.range(0).select(), types).limit(0)
        paths = [f"{self.path}/{folder}" for folder in sorted(set(folders))]
        return self.spark.read.schema(to_ddl(types)).parquet(*paths)

    def _location(self) -> str:
        return str(HadoopPath(self.spark, self.path))

    def _views(self) -> dict[str, dict]:
        return json.loads(self.spark.conf.get(_VIEWS_SETTING, "{}"))

    def _refresh_views(self) -> None:
        for name, view in self._views().items():
            if view["path"] == self._location():
                self.read().select(*view["columns"] or "*").createOrReplaceTempView(
                    name
                )


def publish(rows: DataFrame, path: str) -> StoredTable:
    """Atomically overwrite the table at ``path`` with ``rows``. A failure leaves it unchanged."""
    table = StoredTable(rows.sparkSession, path, dict(rows.dtypes))
    table.replace(rows)
    return table


def by_month(column: str) -> str:
    """Build a yyyyMM partition expression for a date or timestamp, e.g. 202506 for June 2025."""
    return (
        f"coalesce(year({identifier(column)}) * 100 + month({identifier(column)}), 0)"
    )


def _conform_to_schema(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    column_exprs = {
        name: identifier(name) if name in rows.columns else "NULL" for name in types
    }
    return rows.selectExpr(
        *(
            f"cast({column_exprs[name]} AS {dtype}) AS {identifier(name)}"
            for name, dtype in types.items()
        )
    )


def _get_commit_path(spark: SparkSession, path: str, version: int) -> HadoopPath:
    return HadoopPath(spark, f"{path}/commits/{version:010}.json")


def _find_latest_commit(spark: SparkSession, path: str) -> tuple[int, dict]:
    """Find the latest version and its commit by exponential search, as versions are contiguous."""
    version, step = 0, 1
    while step:
        if _get_commit_path(spark, path, version + step).is_file():
            version, step = version + step, step * 2
        else:
            step //= 2
    return version, (
        json.loads(_get_commit_path(spark, path, version).read_text())
        if version
        else {}
    )
