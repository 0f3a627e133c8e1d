"""Tests for toxicity features, boosted trees, calibration and classification of unseen documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tallymill.llm.boosting import fit_calibration, fit_trees
from tallymill.llm.toxicity import ToxicitySettings, drop_toxic, fit_toxicity
from tallymill.llm.toxicity_features import FEATURE_NAMES, Lexicon, features
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support.frames import frame, collect_sorted

LABEL_SCHEMA = "doc_id bigint, toxic int"


def extract_named_features(*texts):
    rows = features(
        pa.array(texts, pa.string()), Lexicon(pa.array(["grob"]), np.array([0.9]))
    )
    return [dict(zip(FEATURE_NAMES, row)) for row in rows]


def predict_scores(spark, model, texts):
    scored_df = documents(spark, texts).select(
        "doc_id", model.score(col("text")).alias("score")
    )
    return [score for _, score in collect_sorted(scored_df)]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a synthetic language in which words starting with "grob" are insults."""
    texts = [
        generate_text(n, 20 + n % 50) + f" grob{n} grobs{n}" * (n % 5 == 0)
        for n in range(300)
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, "grob"), (300, None), (301, "")]
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    labels += [(0, 0), (2, None), (None, 1), (300, 0), (301, 0), (999, 1)]
    train_df = with_conflicting_columns(documents(spark, rows))
    return fit_toxicity(
        train_df, with_conflicting_columns(frame(spark, LABEL_SCHEMA, labels))
    )


def test_features_detect_obfuscation_and_respect_document_boundaries():
    # The insults are synthetic test data.
    all_caps, obfuscated, pronoun_only, insult_only, empty, null = (
        extract_named_features(
            "YOU IDIOT!", "an 1d10t,a gr0bian", "thank you", "moron", "", None
        )
    )
    assert all_caps["insult_density"] == 0.5 and all_caps["shouted_word_rate"] == 1
    assert (all_caps["capital_rate"], all_caps["exclamation_rate"]) == (0.8, 0.1)
    assert (
        all_caps["second_person_proximity"]
        > insult_only["second_person_proximity"]
        == 0
    )
    assert pronoun_only["second_person_density"] == 0.5
    assert obfuscated["lexicon_hits"] == 2 and obfuscated["obfuscated_hit_rate"] == 0.5
    assert set(empty.values()) == set(null.values()) == {0}


def test_trees_learn_feature_interaction():
    samples = np.random.default_rng(0).random((3000, 4))
    labels = ((samples[:, 0] > 0.4) & (samples[:, 2] < 0.6)).astype(float)
    trees = fit_trees(samples[:2000], labels[:2000], np.zeros(4, bool), 60, 3, 0.2)
    assert np.mean((trees.margins(samples[2000:]) > 0) == labels[2000:]) > 0.97


def test_trees_ignore_feature_that_violates_monotonic_constraint():
    samples = np.linspace(0, 1, 200)[:, None]
    trees = fit_trees(
        samples, (samples[:, 0] < 0.3).astype(float), np.ones(1, bool), 20, 3, 0.2
    )
    assert np.ptp(trees.margins(samples)) == 0


def test_calibration_pools_adjacent_violators_and_preserves_order():
    margins = np.arange(6.0)
    probabilities = fit_calibration(
        margins, np.array([0, 1, 0, 0, 1, 1.0])
    ).probabilities(margins)
    assert probabilities == pytest.approx([0, 1 / 3, 1 / 3, 1 / 3, 1, 1], abs=1e-3)
    assert (np.diff(probabilities) > 0).all()


def test_detects_unseen_inflections_at_any_position(spark, model):
    long_text = generate_text(1000, 100_000)
    toxic = [
        f"{generate_text(1001, 40)} Grobian grobbly",
        long_text + " grobian" * 5000,
    ]
    clean = [generate_text(1002, 40), long_text, "", None]
    scores = predict_scores(spark, model, toxic + clean)
    assert min(scores[:2]) > 0.9 and max(scores[2:]) < 0.1
    assert scores[-1] == scores[-2] and all(0 <= score <= 1 for score in scores)


def test_drop_toxic_preserves_clean_rows(spark, model):
    rows = [
        (1, "fine"),
        (1, "fine"),
        (None, None),
        (2, f"{generate_text(0, 30)} groba grobb"),
    ]
    input_df = with_conflicting_columns(documents(spark, rows))
    filtered_df = drop_toxic(input_df, model)
    assert filtered_df.dtypes == input_df.dtypes
    assert collect_sorted(filtered_df, "doc_id") == [(None,), (1,), (1,)]
    assert drop_toxic(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("labels", "bound", "expected"),
    [([], 9, 0), ([(0, 1), (1, 1)], 9, 1), ([(0, 1)], 0, 0)],
)
def test_single_class_or_empty_training_set(spark, labels, bound, expected):
    settings = ToxicitySettings(max_training_rows=bound)
    fitted = fit_toxicity(
        documents(spark, ["a", "b"]), frame(spark, LABEL_SCHEMA, labels), settings
    )
    assert predict_scores(spark, fitted, ["a", None]) == pytest.approx(
        [expected] * 2, abs=0.01
    )
