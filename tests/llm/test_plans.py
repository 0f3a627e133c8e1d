"""Test the corpus plans on the sample tables against SQL, plain Python or held-out labels."""

import zlib

import pandas as pd
import pytest

from tallymill.llm import plans, plans_sql
from tests.llm.support import alphanumeric_words
from tests.support.sql_check import assert_matches_sql

BASE_PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}


def run_and_join_documents(plan, spark, data_dir):
    documents = pd.read_parquet(f"{data_dir}/documents.parquet")
    result = plan(spark, data_dir).toPandas()
    assert sorted(result["doc_id"]) == sorted(documents["doc_id"])
    return result.merge(documents, on="doc_id")


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_groups",
        "archived_pages",
        "embedding_groups",
        "contamination_report",
    ],
)
def test_plan_matches_reference_sql(spark, medium_dir, name):
    result = getattr(plans, name)(spark, medium_dir)
    assert_matches_sql(result, getattr(plans_sql, name.upper()), medium_dir)


def test_license_report(spark, medium_dir):
    report = run_and_join_documents(plans.license_report, spark, medium_dir)
    for row in report.itertuples():
        words = alphanumeric_words(row.text)
        matches = [
            (start, label)
            for label, phrase in BASE_PHRASES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        labels = sorted({label for _, label in matches})
        assert (row.n_words, row.n_base) == (len(words), len(matches))
        assert row.base_labels == ",".join(labels) and set(labels) <= set(
            row.labels.split(",")
        )
        assert not matches or (row.first_word, row.last_word) == (
            min(matches)[0],
            max(matches)[0],
        )
    assert report["labels"].str.contains("gpl-3").any()


def test_source_mix(spark, medium_dir):
    mixed = run_and_join_documents(plans.source_mix, spark, medium_dir)
    source_totals = mixed.groupby("source").agg({"taken": "sum", "target": "first"})
    assert source_totals["target"].sum() == pytest.approx(mixed["size"].sum())
    assert source_totals["taken"].tolist() == pytest.approx(
        source_totals["target"].tolist(), rel=0.02
    )
    assert (mixed["taken"] <= 3 * mixed["size"]).all()


def test_toxicity_on_held_out_labels(spark, medium_dir):
    scored = run_and_join_documents(plans.toxicity_scores, spark, medium_dir)
    assert scored["held_out"].tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scored["doc_id"]
    ]
    held_out = scored[scored["held_out"]].merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet")
    )
    assert (held_out["predicted"] == held_out["toxic"]).mean() > 0.93
    assert held_out["predicted"][held_out["toxic"] == 1].mean() > 0.6


def test_language_detection_on_held_out_documents(spark, medium_dir):
    predictions = run_and_join_documents(plans.predicted_languages, spark, medium_dir)
    assert predictions["held_out"].tolist() == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in predictions["doc_id"]
    ]
    assert (predictions["lang_pred"] == predictions["lang"])[
        predictions["held_out"]
    ].mean() > 0.95


def test_shard_placement(spark, medium_dir):
    assignments = run_and_join_documents(plans.shard_placement, spark, medium_dir)
    encoded = assignments["text"].str.encode("utf-8")
    assert assignments["size"].tolist() == [len(text) + 1 for text in encoded]
    assert assignments["text_crc32"].tolist() == [zlib.crc32(text) for text in encoded]
    expected_sizes = [assignments["size"].sum() / 8] * 8
    assert assignments.groupby("shard")["size"].sum().tolist() == pytest.approx(
        expected_sizes, rel=0.01
    )


def test_chat_texts(spark, medium_dir):
    turns = pd.read_parquet(f"{medium_dir}/conversations.parquet").sort_values("turn")
    lines = "<|im_start|>" + turns["role"] + "\n" + turns["text"] + "<|im_end|>\n"
    texts = set(lines.groupby(turns["conv_id"]).sum())
    non_prefix_texts = [
        text for text in texts if sum(other.startswith(text) for other in texts) == 1
    ]
    assert sorted(plans.chat_texts(spark, medium_dir).toPandas()["text"]) == sorted(
        non_prefix_texts
    )
