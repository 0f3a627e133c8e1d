"""Tests that each pipeline stage handles the rows injected for it and preserves the rest."""

import pandas as pd
import pytest

import corpus_pipeline
from tallymill.workspace import materialize
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support.frames import frame, collect_sorted

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def run_stages(spark, docs_df, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = materialize(stage(spark, docs_df, data_dir), name)
    return results


def test_stages_handle_injected_and_edge_case_rows(spark, medium_dir):
    passage = pd.read_parquet(f"{medium_dir}/benchmark.parquet")["text"][0]
    texts = dict(
        enumerate(
            [generate_text(n, 200) for n in range(40)]
            + [None, "", generate_text(99, 50_000)]
        )
    )
    # The insults are synthetic test data.
    texts[50] = f"{generate_text(50, 150)} you stupid worthless idiot, pathetic moron"
    texts[51], texts[52], texts[53] = (
        texts[0],
        f"{texts[1]} more",
        f"{generate_text(53, 200)} {passage}",
    )
    rows = [(n, text, None, ("a", "b", None)[n % 3], None) for n, text in texts.items()]
    rows += [rows[2], (None, generate_text(60, 200), None, None, None)]
    input_df = with_conflicting_columns(frame(spark, SCHEMA, rows))
    results = run_stages(spark, input_df, medium_dir)

    ids_by_stage = {
        name: [n for (n,) in collect_sorted(df, "doc_id")]
        for name, df in results.items()
    }
    clean_ids = [None, *range(43)]
    assert ids_by_stage["toxicity"] == [None, 0, 1, 2, *range(2, 43), 51, 52, 53]
    assert ids_by_stage["near_duplicates"] == [*clean_ids, 53]
    assert ids_by_stage["decontamination"] == clean_ids
    assert (
        set(ids_by_stage["mixing"]) <= set(clean_ids)
        and ids_by_stage["mixing"].count(1) == 3
    )
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert all(df.dtypes == input_df.dtypes for df in list(results.values())[:-1])


def test_empty_input(spark, small_dir):
    assert (
        run_stages(spark, frame(spark, SCHEMA, []), small_dir)["sharding"].count() == 0
    )


def test_end_to_end_run_produces_balanced_shards(spark, medium_dir):
    sharded_pdf = corpus_pipeline.run(spark, medium_dir).toPandas()
    shard_sizes = (
        sharded_pdf["text"]
        .str.encode("utf-8")
        .str.len()
        .groupby(sharded_pdf["shard"])
        .sum()
    )
    assert shard_sizes.tolist() == pytest.approx([shard_sizes.mean()] * 8, rel=0.02)
