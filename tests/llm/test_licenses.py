"""Tests that the license scan finds every occurrence of a template's key phrases."""

import re

import pytest

from tallymill.llm.license_templates import TEMPLATES, LicenseTemplate
from tallymill.llm.licenses import scan_licenses
from tests.llm.support import (
    alphanumeric_words,
    documents,
    physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import collect_sorted


def notices(spark, texts, *templates):
    scanned_df = scan_licenses(
        with_conflicting_columns(documents(spark, texts)), *templates
    )
    return [matches for _, _, matches in collect_sorted(scanned_df)]


def test_every_template_fully_matches_its_own_text(spark):
    texts = [
        "Copyright. " + re.sub("[{}]", "", template.text) for template in TEMPLATES
    ]
    for index, matches in enumerate(notices(spark, texts)):
        assert (index, pytest.approx(1)) in [
            (match.template, match.score) for match in matches
        ]
        assert {match.label for match in matches} == {TEMPLATES[index].label}


def test_positions_match_brute_force_search(spark):
    texts = [generate_text(seed, 300, vocabulary=4) for seed in range(30)]
    template = LicenseTemplate("made-up", "w3 w0 {w1 w1} w2 {w0} w3")
    for text, matches in zip(texts, notices(spark, texts, [template])):
        words = alphanumeric_words(text)
        starts = [
            n
            for n in range(297)
            if (*words[n : n + 2], words[n + 3]) == ("w1", "w1", "w0")
        ]
        assert [(match.start, match.end) for match in matches] == [
            (n, n + 4) for n in starts
        ]


def test_key_phrases_are_mandatory_and_other_words_raise_the_score(spark):
    texts = [
        "Released under the MIT agreement",
        "MIT under the license, released",
        "under the MIT license",
        "RELEASED\nunder-the (MIT) license",
    ]
    missing, shuffled, partial, full = notices(spark, texts)
    assert missing == shuffled == []
    assert (partial[0].start, full[0].start) == (0, 1)
    assert 0 < partial[0].score < full[0].score == 1


def test_edge_case_rows(spark):
    rows = [(0, None), (1, ""), (2, "cc by nc"), (2, "cc by nc"), (None, "cc by ncé")]
    rows += [(3, f"cc by nc {generate_text(0, 100_000)} CC-BY-NC")]
    scanned_df = scan_licenses(documents(spark, rows))
    actual = [
        (doc_id, num_words, [match.start for match in matches])
        for doc_id, num_words, matches in collect_sorted(scanned_df)
    ]
    assert actual == [
        (None, 3, []),
        (0, 0, []),
        (1, 0, []),
        (2, 3, [0]),
        (3, 100_006, [0, 100_003]),
    ]
    assert "Python" not in physical_plan(scanned_df) and "Arrow" not in physical_plan(
        scanned_df
    )
    assert notices(spark, []) == []


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="no key phrase"):
        notices(spark, ["text"], [LicenseTemplate("vague", "some words")])
