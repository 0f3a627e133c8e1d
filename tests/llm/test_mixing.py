"""Tests that cube sampling preserves totals and inclusion probabilities, and mixing meets targets."""

from collections import Counter

import numpy as np
import pytest

from tallymill.llm.cube import flight, run_landing_phase
from tallymill.llm.mixing import MixSettings, cyclic_weights, mix_documents, plan_mix
from tests.llm.support import NO_BROADCAST_CONF, with_conflicting_columns
from tests.support.frames import frame, collect_sorted
from tests.support.settings import session_settings

SCHEMA = "doc_id bigint, source string, text string"


def weights(spark, **source_weights):
    return frame(spark, "source string, weight double", source_weights.items())


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probabilities = rng.uniform(0.1, 0.9, 12)
    balancing_vars = np.column_stack([rng.integers(1, 1000, 12), np.ones(12)])
    samples = np.array(
        [flight(probabilities, balancing_vars, rng) for _ in range(1500)]
    )
    assert np.allclose(samples @ balancing_vars, probabilities @ balancing_vars)
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= 2
    assert np.abs(samples.mean(axis=0) - probabilities).max() < 0.045


def test_landing_phase_rounds_to_nearest_count_for_equal_sizes():
    balancing_vars = np.column_stack([np.full(10, 7.0), np.ones(10)])
    probabilities = flight(np.full(10, 0.37), balancing_vars, np.random.default_rng(0))
    assert sorted(run_landing_phase(probabilities, balancing_vars)) == [0] * 6 + [1] * 4


def test_balances_word_and_document_counts_across_levels_regardless_of_partitioning(
    spark,
):
    sizes = np.random.default_rng(0).lognormal(3, 1, 900).astype(int) + 1
    df = frame(
        spark, SCHEMA, [(n, "aabc"[n % 4], "w " * size) for n, size in enumerate(sizes)]
    )
    weights_df = weights(spark, a=1, b=3, c=2)
    settings = MixSettings(cell_rows=16)
    plan = plan_mix(df.repartition(1), weights_df, settings)
    with session_settings(spark, NO_BROADCAST_CONF):
        assert collect_sorted(
            plan_mix(df.repartition(7), weights_df, settings)
        ) == collect_sorted(plan)

    for source, group in plan.toPandas().groupby("source"):
        target = sizes.sum() * {"a": 1, "b": 3, "c": 2}[source] / 6
        rate = target / group["size"].sum()
        assert group["target"].tolist() == pytest.approx([target] * len(group))
        assert abs(group["size"] @ group["copies"] - target) <= group["size"].max() / 2
        assert abs(group["copies"].sum() - rate * len(group)) < 2
        assert set(group["copies"]) == {int(rate), int(rate) + 1}


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"a": 1, "b": 30, "c": 100, "d": 169, "unweighted": 10}
    rows = [(n, source, "w " * size) for n, (source, size) in enumerate(sizes.items())]
    plan = plan_mix(
        frame(spark, SCHEMA, rows), weights(spark, a=5, b=2, c=1, d=1, absent=9)
    )
    assert [target for _, target in collect_sorted(plan, "doc_id", "target")] == [
        3,
        90,
        108.5,
        108.5,
        0,
    ]
    assert [copies for _, copies in collect_sorted(plan, "doc_id", "copies")] == [
        3,
        3,
        1,
        1,
        0,
    ]


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    names = ["", "B", "a", "～", "😀", None]
    sources_df = frame(spark, "source string", [(name,) for name in names[::-1] * 2])
    assert dict(collect_sorted(cyclic_weights(sources_df, (5, 2, 1)))) == dict(
        zip(names, [5, 2, 1] * 2)
    )


def test_upsamples_edge_case_rows_unchanged(spark):
    rows = [
        (1, None, "a\x0bb"),
        (1, None, "a\x0bb"),
        (None, None, "c"),
        (2, None, None),
    ]
    rows += [(3, None, ""), (4, None, "w " * 200_000), (5, "wordless", " ")]
    input_df = with_conflicting_columns(frame(spark, SCHEMA, rows))
    mixed_df = mix_documents(
        input_df, cyclic_weights(input_df, (1,)), MixSettings(budget=2)
    )
    assert mixed_df.dtypes == input_df.dtypes
    assert Counter(collect_sorted(mixed_df, "doc_id", "source", "text")) == Counter(
        rows[:-1] * 2
    )


def test_empty_input(spark):
    empty_df = frame(spark, SCHEMA, [])
    assert mix_documents(empty_df, cyclic_weights(empty_df, (1,))).count() == 0
