"""Tests that language profiles distinguish scripts and languages deterministically."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallymill.llm.language_id import LanguageSettings, _ItemMemory, fit_language_model
from tests.llm.support import documents, with_conflicting_columns
from tests.support.frames import frame, collect_sorted

SCHEMA = "lang string, text string"
SAMPLES = [
    (
        "en",
        "the weather is nice and the children are playing with their friends in the garden",
    ),
    ("de", "das Wetter ist schön und die Kinder spielen mit ihren Freunden im Garten"),
    ("ru", "погода хорошая и дети играют со своими друзьями в саду"),
    ("zh", "天气很好，孩子们和朋友们在花园里玩"),
]


def predict_languages(spark, model, texts):
    predictions_df = documents(spark, texts).select(
        "doc_id", model.identify(col("text")).alias("found")
    )
    return [tuple(result) for _, result in collect_sorted(predictions_df)]


@pytest.fixture(scope="module")
def model(spark):
    invalid_samples = [
        (None, "no language"),
        ("en", None),
        ("digits", "123"),
        ("blank", ""),
    ]
    return fit_language_model(
        with_conflicting_columns(frame(spark, SCHEMA, SAMPLES + invalid_samples))
    )


def test_classifies_unseen_sentences(spark, model):
    texts = [
        "They are with the child.",
        "DIE FREUNDE SPIELEN",
        "хорошие друзья",
        "孩子们在花园里",
    ]
    assert [lang for lang, _ in predict_languages(spark, model, texts)] == [
        "en",
        "de",
        "ru",
        "zh",
    ]
    assert model.languages == ["de", "en", "ru", "zh"]


def test_score_is_cosine_similarity_sensitive_to_letter_order(spark, model):
    text = SAMPLES[0][1]
    original, reformatted, backwards = predict_languages(
        spark, model, [text, f"1. {text.upper()}!", text[::-1]]
    )
    assert original == reformatted == ("en", pytest.approx(1))
    assert backwards[1] < 0.3


def test_profile_is_weighted_sum_of_ngram_vectors(spark):
    letters = [chr(0x4E00 + n) for n in range(600)]
    weights = np.array([1 + n % 7 for n in range(599)] + [300])
    text = "".join(
        letter * weight**2 for letter, weight in zip(letters, weights.tolist())
    )
    settings = LanguageSettings(dimensions=256, gram_letters=1)
    (prototype,) = fit_language_model(
        frame(spark, SCHEMA, [("zh", text)]), settings
    ).prototypes

    # The spaces padding both ends of the text have a combined weight of 1.
    ngrams = np.array([*map(ord, letters), ord(" ")])
    item_memory = _ItemMemory(settings, ngrams)
    vectors = np.array(
        [item_memory.bundle(ngram, np.ones(1)) for ngram in ngrams[:, None]]
    )
    expected = np.append(weights, 1) @ vectors
    assert np.array_equal(np.abs(vectors), np.ones_like(vectors))
    assert prototype == pytest.approx(expected / np.linalg.norm(expected))


def test_edge_case_texts(spark, model):
    digit_prefixed_text = "123 " * 100_000 + "die Kinder spielen"
    predictions = predict_languages(
        spark, model, [None, "", "12 + 3 😀", "́", "x", digit_prefixed_text]
    )
    assert predictions[:4] == [("und", 0)] * 4
    assert predictions[4][0] in model.languages and predictions[5][0] == "de"


def test_prototypes_are_partition_invariant_and_ties_break_alphabetically(spark):
    training_df = frame(
        spark, SCHEMA, [(lang, text) for lang in "ba" for _, text in SAMPLES * 3]
    )
    single_partition_model = fit_language_model(training_df.repartition(1))
    multi_partition_model = fit_language_model(training_df.repartition(5))
    assert np.array_equal(
        single_partition_model.prototypes, multi_partition_model.prototypes
    )
    assert predict_languages(spark, single_partition_model, ["the garden"])[0][0] == "a"


def test_empty_input_and_too_many_languages(spark):
    empty_model = fit_language_model(frame(spark, SCHEMA, []))
    assert predict_languages(spark, empty_model, ["words"]) == [("und", 0)]
    assert predict_languages(spark, empty_model, []) == []
    with pytest.raises(ValueError, match="more than 3"):
        fit_language_model(
            frame(spark, SCHEMA, SAMPLES), LanguageSettings(max_languages=3)
        )
