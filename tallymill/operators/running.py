"""Running sums, running maxima and exact quantiles over groups too large for one task.

A plain window processes each group in a single task. This module range-partitions the rows into
slices at sampled boundaries and runs the window within each slice. Only groups that contain a
boundary can span slices, so the table of carry-over aggregates has at most two rows per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    greatest,
    lit,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from tallymill.functions.quoting import identifier, is_in_sql
from tallymill.operators.joins import get_shuffle_partitions

# Histograms with at most this many rows are too small to benefit from range partitioning.
SMALL_HISTOGRAM_ROWS = 50_000

# Approximate minimum slice size, unless that would leave too few slices for good parallelism.
ROWS_PER_SLICE = 100_000

_FEWEST_SLICES = 56
_SAMPLES_PER_CUT = 8
_SLICES_PER_TASK = 8
_MOST_CUTS = 20_000
_EXACT_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_EARLIER_ROWS = (Window.unboundedPreceding, -1)
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


class _WindowAggregate(NamedTuple):
    """The aggregate function ``fold`` applied to ``value`` over the window frame ``frame``.

    ``merge`` combines the carry-over aggregate with the slice-local result.
    """

    name: str
    value: Column
    fold: Callable[[Column | str], Column]
    frame: tuple[int, int]
    merge: Callable[[str, str], Column]

    @property
    def carried(self) -> str:
        return f"_carried_{self.name}"

    def over(self, window: WindowSpec, value: Column | str) -> Column:
        return self.fold(value).over(window.rowsBetween(*self.frame))


class _RangeBoundaries(NamedTuple):
    """Expressions that assign rows to slices.

    ``place`` is the row's sort key, ``in_cut_group`` tests whether its group contains a boundary,
    and ``search_steps`` perform a binary search over the boundaries.
    """

    place: Column
    in_cut_group: Column
    search_steps: list[Column]

    def with_slice(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice``: the number of boundaries up to the row, or 0 if its group has none."""
        sliced_df = rows.withColumns(
            {"_slice": when(self.in_cut_group, 0), "_place": self.place}
        )
        for step in self.search_steps:
            sliced_df = sliced_df.withColumn("_slice", step)
        return sliced_df.drop("_place").fillna({"_slice": 0})


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    sums_before: Mapping[str, Column] | None = None,
    maxima_before: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
    uncut_rows: int = 0,
) -> DataFrame:
    """Add window aggregates, partitioned by ``keys`` and sorted ascending by ``order``.

    Each mapping goes from an output column name to the expression to aggregate. ``sums_before``
    (zero on the first row) and ``maxima_before`` (null on the first row) cover the preceding rows
    of the group; ``totals`` covers all its rows. With no ``keys``, the whole table is one group.

    ``order`` must have no ties within a group. ``rows`` is read several times, so it should be a
    scan. Inputs with at most ``uncut_rows`` rows skip range partitioning and use a plain window.
    """
    aggregates = [
        _WindowAggregate(name, value, *spec)
        for expressions, *spec in (
            (sums_before, F.sum, _EARLIER_ROWS, _add_null_safe),
            (maxima_before, F.max, _EARLIER_ROWS, greatest),
            (totals, F.sum, _ALL_ROWS, coalesce),
        )
        for name, value in (expressions or {}).items()
    ]

    def build_window_columns(window: WindowSpec) -> list[Column]:
        return [
            agg.over(window.orderBy(*order), agg.value).alias(agg.name)
            for agg in aggregates
        ]

    row_count = rows.count()
    if row_count <= uncut_rows:
        return rows.select(
            "*", *build_window_columns(Window.partitionBy(*keys))
        ).fillna(0, list(sums_before or ()))

    group_key = struct(*keys) if keys else lit(0)
    boundaries = _sample_range_boundaries(rows, row_count, keys, order)

    cross_slice_window = Window.partitionBy("_group").orderBy("_slice")
    carryover_df = (
        boundaries.with_slice(rows.filter(boundaries.in_cut_group))
        .groupBy(group_key.alias("_group"), "_slice")
        .agg(*(agg.fold(agg.value).alias(agg.carried) for agg in aggregates))
        .withColumns(
            {
                agg.carried: agg.over(cross_slice_window, agg.carried)
                for agg in aggregates
            }
        )
    )
    return (
        boundaries.with_slice(rows)
        .select(
            "*",
            group_key.alias("_group"),
            *build_window_columns(Window.partitionBy("_slice", *keys)),
        )
        .join(broadcast(carryover_df), ["_slice", "_group"], "left")
        .select(
            *rows.columns,
            *(agg.merge(agg.carried, agg.name).alias(agg.name) for agg in aggregates),
        )
    )


def exact_quantiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return one row per group, with a column for each named quantile of ``order[0]``.

    Each row of ``histogram_df`` represents ``count`` equal values, and the input must meet the
    requirements of :func:`with_running_aggregates`. Quantile q of n values is the ceil(q * n)-th
    smallest (nearest rank), so the median of an even number of values is the lower middle one.
    """
    count = col("count")
    cumulative_df = with_running_aggregates(
        histogram_df,
        keys,
        order,
        sums_before={"_below": count},
        totals={"_all": count},
        uncut_rows=SMALL_HISTOGRAM_ROWS,
    )

    def build_quantile_sql(quantile: Fraction) -> str:
        reaches_quantile = (
            f"(_below + count) * {quantile.denominator} >= _all * {quantile.numerator}"
        )
        return f"min(if({reaches_quantile}, {identifier(order[0])}, NULL))"

    return cumulative_df.groupBy(*keys).agg(
        *(
            expr(build_quantile_sql(quantile)).alias(name)
            for name, quantile in quantiles.items()
        )
    )


def _add_null_safe(carried: str, local: str) -> Column:
    return expr(
        f"coalesce({identifier(carried)}, 0) + coalesce({identifier(local)}, 0)"
    )


def _sample_range_boundaries(
    rows: DataFrame, row_count: int, keys: Sequence[str], order: Sequence[str]
) -> _RangeBoundaries:
    """Sample range boundaries, capping their number based on the shuffle partition count.

    The choice of boundaries does not affect the aggregate results.
    """
    target_slices = min(
        _FEWEST_SLICES + row_count // ROWS_PER_SLICE,
        _SLICES_PER_TASK * get_shuffle_partitions(rows.sparkSession),
        _MOST_CUTS // 2,
    )
    sort_key = struct(*keys, *order)
    group_hash = f"xxhash64({', '.join(['0', *map(identifier, keys)])})"
    sample_df = (
        rows.sample(
            fraction=min(1.0, target_slices * _SAMPLES_PER_CUT / row_count), seed=1
        )
        .select(sort_key.alias("place"), expr(group_hash).alias("group_hash"))
        .limit(_MOST_CUTS * _SAMPLES_PER_CUT)
    )
    evenly_spaced_samples = F.filter(
        sort_array(collect_list(struct("place", "group_hash"))),
        lambda _, index: index % _SAMPLES_PER_CUT == 0,
    )
    boundaries_json, group_hashes = (
        sample_df.agg(evenly_spaced_samples.alias("cuts"))
        .select(to_json("cuts.place", _EXACT_JSON), "cuts.group_hash")
        .first()
    )
    boundaries = from_json(
        lit(boundaries_json), ArrayType(sample_df.schema["place"].dataType), _EXACT_JSON
    )
    strides = (2**power for power in reversed(range(len(group_hashes).bit_length())))
    search_steps = [
        _binary_search_step(sort_array(boundaries), stride) for stride in strides
    ]
    return _RangeBoundaries(
        sort_key, expr(is_in_sql(group_hash, set(group_hashes))), search_steps
    )


def _binary_search_step(sorted_boundaries: Column, stride: int) -> Column:
    """Advance ``_slice`` by ``stride`` if the boundary there is at or before the row's sort key.

    The generator stops Spark from collapsing the steps into one expression of exponential size.
    """
    next_index = expr(f"_slice + {stride}")
    should_advance = try_element_at(sorted_boundaries, next_index) <= col("_place")
    return explode(array(when(should_advance, next_index).otherwise(col("_slice"))))
