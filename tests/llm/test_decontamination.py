"""Tests that decontamination flags the same words as a brute-force n-gram search."""

from tallymill.llm.decontamination import (
    DecontaminationSettings,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    NO_BROADCAST_CONF,
    alphanumeric_words,
    documents,
    physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import frame, collect_sorted
from tests.support.settings import session_settings


def benchmark(spark, items):
    return frame(spark, "item_id bigint, text string", items)


def brute_force_contamination(texts, items, ngram_size):
    ngram_index = {}
    for item_id, text in items:
        words = alphanumeric_words(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + ngram_size]), set()).add(
                item_id
            )
    lengths = set(map(len, ngram_index))
    for doc_id, text in enumerate(texts):
        words = alphanumeric_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        ), sorted(matched_positions)


def assert_equals_brute_force(spark, texts, items, settings=DecontaminationSettings()):
    input_df = with_conflicting_columns(documents(spark, texts))
    result_df = find_contamination(
        input_df, with_conflicting_columns(benchmark(spark, items)), settings
    )
    actual = [
        (*row, [position for span in spans for position in range(*span)])
        for *row, spans in collect_sorted(result_df)
    ]
    assert actual == list(
        brute_force_contamination(texts, items, settings.window_words)
    )


def test_dense_overlaps_in_multiple_blocks(spark):
    texts = [generate_text(seed, seed % 60, vocabulary=5) for seed in range(120)]
    items = [(n, generate_text(500 + n, 2 + n, vocabulary=5)) for n in range(14)]
    with session_settings(spark, NO_BROADCAST_CONF):
        assert_equals_brute_force(
            spark, texts, items, DecontaminationSettings(5, 3, 1500)
        )


def test_edge_case_texts_and_benchmark_items(spark):
    words = generate_text(0, 30).split()
    items = [
        (10, " ".join(words)),
        (9, " ".join(words[5:])),
        (9, " ".join(words[5:])),
        (3, "Élan"),
    ]
    items += [(4, None), (5, ""), (6, "?!"), (None, "no id here"), (7, "la " * 12)]
    items += [(8, "two words")]
    texts = [
        None,
        "",
        "...",
        " ".join(words[:9]),
        "-\n".join(words[:10]).upper(),
        " ".join(words * 2),
    ]
    texts += [
        "élan",
        "ÉLAN vital",
        "no_id_here",
        "la " * 9,
        "la " * 25,
        "words two",
        "two words",
    ]
    texts += [f"{generate_text(1, 100_000)} {' '.join(words[-10:])}", "two\xa0words 😀"]
    assert_equals_brute_force(spark, texts, items)


def test_rows_with_duplicate_ids_are_filtered_independently(spark):
    rows = [
        (1, "a secret"),
        (1, "fine"),
        (None, "secret"),
        (None, None),
        (2, "ok"),
        (2, "ok"),
    ]
    input_df = with_conflicting_columns(documents(spark, rows))
    clean_df = drop_contaminated(input_df, benchmark(spark, [(0, "Secret")]))
    assert clean_df.dtypes == input_df.dtypes
    assert collect_sorted(clean_df, "doc_id", "text") == [
        (None, None),
        (1, "fine"),
        (2, "ok"),
        (2, "ok"),
    ]


def test_handles_empty_inputs_and_uses_no_python_udfs(spark):
    result_df = find_contamination(
        documents(spark, ["some words"]), benchmark(spark, [])
    )
    assert collect_sorted(result_df) == [(0, 2, 0, [], [])]
    assert "Python" not in physical_plan(result_df) and "Arrow" not in physical_plan(
        result_df
    )
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(0, "a")])).count()
        == 0
    )
