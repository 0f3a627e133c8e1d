"""Apply a numbered series of loads (correction files or daily exports) to the sales table.

Load validation does not depend on the table's state, and each order takes its values from the
latest accepted load. Many loads can therefore be validated in one pass and committed together
with their load log entries, instead of one at a time. A restart resumes with the loads missing
from the log, and an out-of-order load never overwrites a later one.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.functions.quoting import is_in_sql
from tallymill.jobs.load import NO_VALID_ROW, LoadOutcome
from tallymill.jobs.tables import (
    CORRECTION_LINEAGE_COLUMNS,
    EXPORT_LINEAGE_COLUMNS,
    filter_newer_than_stored,
)
from tallymill.operators.conform import (
    check_constraints,
    filter_loadable_rows,
    validate_cleaned_rows,
    validate_load_rows,
)
from tallymill.operators.dedup import keep_last
from tallymill.operators.sales_cleaning import DEFAULT_RULES, CleaningRules, clean_sales
from tallymill.schemas import SALES_COLUMNS
from tallymill.sources.stored_table import StoredTable
from tallymill.workspace import materialize, temporary_tables

# Side tables that record the outcome of each load.
CORRECTION_LOG = "correction_log"
EXPORT_LOG = "export_log"

# Maximum number of loads per commit, which bounds the work lost if a run is interrupted.
LOADS_PER_COMMIT = 1_000

_LOG_SCHEMA = pa.schema(
    {
        "load_id": "int64",
        "rows_read": "int64",
        "dropped_rows": "int64",
        "loaded_rows": "int64",
        "refusal": "string",
    }
)

log = logging.getLogger(__name__)


def replay_corrections(
    corrections: DataFrame, table: StoredTable, loads_per_commit: int = LOADS_PER_COMMIT
) -> int:
    """Apply unprocessed batches in ``batch_id`` order and return the number processed."""

    def validate(df: DataFrame) -> DataFrame:
        batch = df.select("batch_id", "row_id", *SALES_COLUMNS)
        return validate_load_rows(
            batch.toDF(*CORRECTION_LINEAGE_COLUMNS, *SALES_COLUMNS)
        )

    series = _LoadSeries(
        corrections, "batch_id", validate, CORRECTION_LINEAGE_COLUMNS, CORRECTION_LOG
    )
    return series.apply_to(table, loads_per_commit)


def backfill_exports(
    raw: DataFrame,
    table: StoredTable,
    rules: CleaningRules = DEFAULT_RULES,
    loads_per_commit: int = LOADS_PER_COMMIT,
) -> int:
    """Clean and load each unprocessed ``export_id`` and return the number processed.

    Deduplication keeps an order's first valid row within an export, then its latest export.
    """

    def validate(df: DataFrame) -> DataFrame:
        return validate_cleaned_rows(
            clean_sales(df, rules, within=["export_id"]).drop("row_id")
        )

    series = _LoadSeries(raw, "export_id", validate, EXPORT_LINEAGE_COLUMNS, EXPORT_LOG)
    return series.apply_to(table, loads_per_commit)


@dataclass(frozen=True)
class _LoadSeries:
    """A series of loads, with raw rows in ``cells`` and the load ID column named by ``number``.

    ``rate`` validates the raw rows and returns them with the lineage columns ``origin``, the first
    of which is the load ID.
    """

    cells: DataFrame
    number: str
    rate: Callable[[DataFrame], DataFrame]
    origin: tuple[str, ...]
    log_name: str

    def apply_to(self, table: StoredTable, loads_per_commit: int) -> int:
        table.create()
        processed_count = 0
        while pending := self._next_loads(table, loads_per_commit):
            self._commit(table, pending)
            processed_count += len(pending)
            if len(pending) < loads_per_commit:
                break
        return processed_count

    def _next_loads(self, table: StoredTable, limit: int) -> dict[int, int]:
        """Return row counts by load ID for the first ``limit`` loads missing from the log."""
        loads = self.cells.groupBy(self.number).count().toDF("load_id", "rows_read")
        if (load_log := table.side_table(self.log_name)) is not None:
            loads = loads.join(load_log, "load_id", "left_anti")
        return dict(loads.orderBy("load_id").take(limit))

    def _commit(self, table: StoredTable, pending: Mapping[int, int]) -> None:
        pending_rows = self.cells.filter(is_in_sql(self.number, pending))
        with temporary_tables():
            validated = materialize(self.rate(pending_rows), "loads")
            outcomes = self._judge(validated, pending)
            rejected_ids = [
                load_id for load_id, outcome in outcomes.items() if outcome.refusal
            ]
            accepted = filter_loadable_rows(validated).filter(
                f"NOT {is_in_sql(self.origin[0], rejected_ids)}"
            )
            latest = keep_last(accepted, ["order_id"], self.origin)
            updates = filter_newer_than_stored(
                latest, table, self.origin, oldest=min(pending)
            )
            table.upsert(
                materialize(updates, "orders"),
                **{self.log_name: self._extended_log(table, pending, outcomes)},
            )
        log.info(
            "committed %d loads, of which %d were refused",
            len(pending),
            len(rejected_ids),
        )

    def _judge(
        self, validated: DataFrame, pending: Mapping[int, int]
    ) -> dict[int, LoadOutcome]:
        """Return each load's outcome. Rows filtered out before validation count as dropped."""
        outcomes = {
            load_id: LoadOutcome(count, 0, NO_VALID_ROW)
            for load_id, count in pending.items()
        }
        for result in check_constraints(validated, self.origin[:1]).collect():
            load_id, outcome = result[self.origin[0]], LoadOutcome.of(result)
            filtered_count = pending[load_id] - result.rows_read
            outcomes[load_id] = replace(
                outcome, dropped_rows=outcome.dropped_rows + filtered_count
            )
        return outcomes

    def _extended_log(
        self,
        table: StoredTable,
        pending: Mapping[int, int],
        outcomes: Mapping[int, LoadOutcome],
    ) -> DataFrame:
        records = [
            {"load_id": load_id, "rows_read": pending[load_id], **asdict(outcome)}
            for load_id, outcome in outcomes.items()
        ]
        new_entries = table.spark.createDataFrame(
            pa.Table.from_pylist(records, _LOG_SCHEMA)
        )
        load_log = table.side_table(self.log_name)
        return (new_entries if load_log is None else load_log.union(new_entries)).hint(
            "rebalance"
        )
