"""Mix sources to target weights using balanced sampling.

If a source's target is r times its size, each document gets floor(r) copies, plus one more with
probability r - floor(r). The cube method (:mod:`cube`) balances these draws so that the source's
word and document counts both match their expected values. The flight phase runs in cells of bounded
size, each leaving at most two documents undecided. These are regrouped at the next level until the
rest of the source fits in one cell, which runs the landing phase. This distributes a source of any
size across tasks.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from tallymill.llm.cube import flight, run_landing_phase
from tallymill.llm.frames import join_lookup, column, fingerprint
from tallymill.operators.running import SMALL_HISTOGRAM_ROWS, with_running_aggregates
from tallymill.workspace import materialize

_NUM_BALANCING_VARIABLES = 2


@dataclass(frozen=True)
class MixSettings:
    """Settings for sampling ``budget`` times the corpus's words, up to ``max_epochs`` per source."""

    budget: float = 1.0
    max_epochs: int = 3
    cell_rows: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or self.max_epochs < 1
            or self.cell_rows < 2 * _NUM_BALANCING_VARIABLES
        ):
            raise ValueError(
                "a mix needs a budget, one epoch and cells of four rows at least"
            )


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null text."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("bigint")


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute each document's copy count in the mix. ``weights`` has ``source`` and ``weight``.

    The result has ``doc_id``, ``source``, ``size`` (words), ``n_rows``, ``copies``, the source's
    ``source_size`` and ``target``, and the content fingerprint ``key``. It is deterministic for a
    given input and seed, regardless of row order or partitioning.

    Null sources and ids are treated like any other value, and null texts have size 0. Sources
    without a positive weight are not sampled. Rows with the same id, source and text are sampled
    together as one result row; ``n_rows`` counts them. Other columns are ignored, and empty input
    produces empty output.
    """
    key_cols = [column(id_col), column(source_col), column(text_col)]
    units = materialize(
        documents.select(fingerprint(*key_cols), *key_cols[:2], word_count(key_cols[2]))
        .toDF("key", "doc_id", "source", "size")
        .groupBy("key", "doc_id", "source", "size")
        .agg(count("*").alias("n_rows"))
        .withColumn("stratum", fingerprint(col("source"))),
        "units",
    )
    targets = materialize(_allocate_source_budgets(units, weights, settings), "targets")
    max_source_units = targets.agg(F.max("units")).first()[0] or 0
    rate = f"least(coalesce(try_divide(target, source_size), 0), {settings.max_epochs})"
    pending = join_lookup(units, targets, ["stratum"]).selectExpr(
        "*", f"floor({rate}) AS whole", f"{rate} - floor({rate}) AS chance"
    )

    levels, units_per_cell = [], settings.cell_rows
    while True:
        levels.append(
            materialize(
                _run_flight_phase(pending, units_per_cell, settings.seed), "flight"
            )
        )
        if units_per_cell >= max_source_units:
            break
        pending = levels[-1].filter("chance NOT IN (0, 1)")
        units_per_cell *= settings.cell_rows // _NUM_BALANCING_VARIABLES
    return (
        reduce(DataFrame.union, levels)
        .filter("chance IN (0, 1)")
        .withColumn("copies", expr("int(whole + chance)"))
        .select(
            "doc_id",
            "source",
            "size",
            "n_rows",
            "copies",
            "source_size",
            "target",
            "key",
        )
    )


def mix_documents(
    documents: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Replicate each row by its copy count from :func:`plan_mix`, preserving all columns."""
    plan = plan_mix(documents, weights, settings, id_col, text_col, source_col)
    key = fingerprint(column(id_col), column(source_col), column(text_col))
    keyed = documents.select(key.alias("key"), struct("*").alias("row"))
    sampled = join_lookup(
        keyed, plan.filter("copies > 0").select("key", "copies"), ["key"]
    )
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign ``cycle`` weights round-robin to ``source`` values in code point order, nulls last."""
    names = materialize(
        sources.selectExpr("source", "source IS NULL AS last").distinct(), "names"
    )
    ranked = with_running_aggregates(
        names,
        [],
        ["last", "source"],
        sums_before={"rank": lit(1)},
        uncut_rows=SMALL_HISTOGRAM_ROWS,
    )
    weight = get(lit(list(cycle)), (col("rank") % len(cycle)).cast("int"))
    return ranked.select("source", weight.alias("weight"))


def _allocate_source_budgets(
    units: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's capacity.

    Uses water-filling: sources saturate in order of capacity per unit weight. For each source,
    assuming all earlier ones are saturated gives a candidate number of words per unit weight for
    the rest. The largest candidate is the actual fill level.
    """
    source_weights = weights.groupBy(fingerprint(col("source")).alias("stratum")).agg(
        F.max("weight").cast("decimal(28, 12)").alias("weight")
    )
    sources = materialize(
        units.groupBy("stratum")
        .agg(expr("sum(size * n_rows) AS source_size"), count("*").alias("units"))
        .join(source_weights, "stratum", "left")
        .withColumn("weight", greatest("weight", lit(0)))
        .withColumn(
            "capacity", expr(f"if(weight > 0, source_size * {settings.max_epochs}, 0)")
        )
        .withColumn(
            "fills_at", expr("coalesce(try_divide(capacity, double(weight)), 0)")
        ),
        "sources",
    )
    running_totals = with_running_aggregates(
        sources,
        [],
        ["fills_at", "stratum"],
        sums_before={"filled": col("capacity"), "spent": col("weight")},
        totals={"words": col("source_size"), "weights": col("weight")},
        uncut_rows=SMALL_HISTOGRAM_ROWS,
    )
    remaining_budget = col("words") * float(settings.budget) - col("filled")
    words_per_weight = try_divide(
        remaining_budget, (col("weights") - col("spent")).cast("double")
    )
    fill_level = running_totals.agg(F.max(words_per_weight)).first()[0] or 0.0
    target = least(
        col("capacity").cast("double"), col("weight").cast("double") * fill_level
    )
    return sources.select("stratum", "source_size", "units", target.alias("target"))


def _run_flight_phase(units: DataFrame, units_per_cell: int, seed: int) -> DataFrame:
    """Run one flight-phase level; each cell covers ``units_per_cell`` original units of a source."""

    def sample_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("words", "descending"), ("key", "ascending")])
        balancing_vars = np.column_stack([cell["words"], cell["n_rows"]]).astype(float)
        rng = np.random.default_rng([seed, units_per_cell, *cell["key"][0].as_py()])
        probs = flight(cell["chance"].to_numpy(), balancing_vars, rng)
        if cell["units"][0].as_py() <= units_per_cell:
            probs = run_landing_phase(probs, balancing_vars)
        return cell.drop(["cell", "words", "chance"]).append_column(
            "chance", pa.array(probs)
        )

    n_cells = ceil(col("units") / units_per_cell)
    return (
        units.withColumn(
            "cell", pmod(xxhash64("key", lit(seed), lit(units_per_cell)), n_cells)
        )
        .withColumn("words", col("size") * col("n_rows"))
        .groupBy("stratum", "cell")
        .applyInArrow(sample_cell, units.schema)
    )
