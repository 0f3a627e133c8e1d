"""Tests that the Jaccard join matches a brute-force comparison of all pairs."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tallymill.llm.divide_skip import InvertedIndex
from tallymill.llm.jaccard_join import (
    JaccardSettings,
    drop_near_duplicates,
    jaccard_join,
)
from tallymill.llm.jaccard_screen import screen
from tallymill.llm.linking import tiles
from tests.llm.support import (
    NO_BROADCAST_CONF,
    ascii_lower,
    degrees_and_components,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import collect_sorted
from tests.support.settings import session_settings

RESULT_COLUMNS = ("doc_id", "n_shingles", "n_links", "component_id")


def brute_force_jaccard_join(texts, shingle_size=5, threshold_pct=80):
    def get_shingles(text):
        words = ascii_lower(text).encode().split()
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
        return {tuple(words[start : start + shingle_size]) for start in starts}

    sets = list(map(get_shingles, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]
    node_stats = degrees_and_components(range(len(sets)), edges)
    return [(n, len(shingles), *node_stats[n]) for n, shingles in enumerate(sets)]


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(3)}"
    return " ".join(words)


def make_near_duplicate_corpus():
    """Build a corpus with near-duplicates above and below the threshold.

    It also contains a chain of overlapping texts, exact duplicates and a shared passage.
    """
    chain = generate_text(1, 400).split()
    passage = generate_text(2, 60)
    texts = [
        apply_random_edits(generate_text(0, 120), seed, seed % 4) for seed in range(200)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 8)]
    texts += [f"{passage} {generate_text(100 + n, n)}" for n in range(60)]
    texts += [generate_text(3, 30)] * 150 + [
        generate_text(200 + n, 80) for n in range(40)
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("density", [0.02, 0.3, 0.95])
def test_search_returns_exactly_the_sets_meeting_min_overlap(density):
    rng = np.random.default_rng(0)
    membership = rng.random((300, 80)) < density * rng.random(80) ** 0.5
    membership[np.arange(300), rng.integers(80, size=300)] = True
    sets = [np.flatnonzero(row).astype(np.uint64) for row in membership]
    index = InvertedIndex(sets)
    for query in range(0, 300, 7):
        overlaps = (membership & membership[query]).sum(axis=1)
        for min_overlap in {1, 2, max(1, len(sets[query]) // 2), len(sets[query])}:
            for id_limit in (query, 300):
                matched_ids, counts = index.search(sets[query], min_overlap, id_limit)
                assert (
                    matched_ids.tolist()
                    == np.flatnonzero(overlaps[:id_limit] >= min_overlap).tolist()
                )
                assert counts.tolist() == overlaps[matched_ids].tolist()


def test_small_tiles_find_each_edge_once_with_broadcast_disabled(spark):
    texts = make_near_duplicate_corpus()
    settings = JaccardSettings(
        part_bytes=10_000, block_documents=70, block_shingles=6000
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        actual = collect_sorted(
            jaccard_join(documents(spark, texts), settings), *RESULT_COLUMNS
        )
    assert actual == brute_force_jaccard_join(texts)


def test_components_are_the_same_without_counting_links(spark):
    texts = make_near_duplicate_corpus()
    settings = JaccardSettings(block_documents=20)
    result_df = jaccard_join(documents(spark, texts), settings, count_links=False)
    assert collect_sorted(result_df) == [
        (n, size, component_id, 1)
        for n, size, _, component_id in brute_force_jaccard_join(texts)
    ]


def test_pages_with_low_template_overlap_are_pruned_before_tiling(spark, monkeypatch):
    tiled_nodes = set()

    def spy_tiles(entries_df, load):
        tiled_nodes.update(node for (node,) in entries_df.select("node").collect())
        return tiles(entries_df, load)

    monkeypatch.setattr("tallymill.llm.jaccard_join.tiles", spy_tiles)
    # The template has 100 shingles, so two pages match if they add at most 25 in total.
    extra_word_counts = [10, 15, *[16, 20, 24] * 30]
    texts = [
        f"{generate_text(0, 104)} p{n} {generate_text(n + 1, num_words - 1)}"
        for n, num_words in enumerate(extra_word_counts)
    ]
    result_df = jaccard_join(
        documents(spark, texts), JaccardSettings(block_documents=20)
    )
    assert collect_sorted(result_df, *RESULT_COLUMNS) == brute_force_jaccard_join(texts)
    assert tiled_nodes == {0, 1}


def test_custom_shingle_size_and_threshold(spark):
    texts = [generate_text(seed, 1 + seed % 25, vocabulary=4) for seed in range(150)]
    result_df = jaccard_join(documents(spark, texts), JaccardSettings(2, 0.55))
    assert collect_sorted(result_df, *RESULT_COLUMNS) == brute_force_jaccard_join(
        texts, 2, 55
    )


def test_edge_case_texts(spark):
    long_text = generate_text(5, 150_000)
    texts = [
        None,
        None,
        "",
        "",
        " \t\n",
        "a",
        "A",
        "a b",
        "a  B\x0b",
        "b a",
        "É",
        "é",
        "a\xa0b",
    ]
    texts += [
        "x " * 5,
        "x " * 50,
        "a\0",
        long_text,
        apply_random_edits(long_text, 1, 50),
    ]
    # Sharing four of five shingles puts the similarity exactly at the threshold.
    texts += ["1 2 3 4 5 6 7 8", "1 2 3 4 5 6 7 8 9", "0 1 2 3 4 5 6 7"]
    result_df = jaccard_join(with_conflicting_columns(documents(spark, texts)))
    assert collect_sorted(result_df, *RESULT_COLUMNS) == brute_force_jaccard_join(texts)


def test_keeps_one_row_per_component(spark):
    text = generate_text(0, 200)
    rows = [
        (5, text),
        (-3, apply_random_edits(text, 1, 1)),
        (7, "twice"),
        (7, "twice"),
        (8, None),
        (9, None),
    ]
    rows += [
        (None, "no id"),
        (10, "one text"),
        (10, "another text"),
        (11, text),
        (11, text),
    ]
    rows += [(8, None), (9, None)]
    input_df = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    assert collect_sorted(deduped_df, "doc_id") == [
        (None,),
        (-3,),
        (7,),
        (8,),
        (9,),
        (10,),
    ]


def test_screening_marks_only_unrelated_documents_as_isolated(spark):
    texts = [generate_text(seed, 200) for seed in range(50)] + [
        apply_random_edits(generate_text(0, 200), 0, 3)
    ]
    screened_df = screen(
        documents(spark, texts).toDF("id", "text"), 5, Fraction(4, 5), 4
    )
    assert collect_sorted(screened_df.filter("NOT isolated"), "id") == [(0,), (50,)]


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        JaccardSettings(threshold=0)
