"""Tests for standardization, fuzzy matching and typo clustering, with brute-force references."""

import itertools
import random
from difflib import SequenceMatcher

import pytest

from tallymill.functions.similarity import fuzzy_match_name
from tallymill.operators import joins, vocabulary
from tallymill.operators.components import connected_components
from tallymill.operators.standardize import (
    ProductRule,
    standardize_product,
    standardize_region,
)
from tallymill.operators.typo_groups import group_spellings
from tallymill.plans import spellings
from tests.support.awkward_rows import EMOJI
from tests.support.frames import cells, frame, collect_sorted
from tests.support.settings import session_settings


def brute_force_best_match(text, names, cutoff=0.75):
    scores = [
        (SequenceMatcher(None, name, text, autojunk=False).ratio(), name)
        for name in names
    ]
    return max(scores) if scores and max(scores)[0] >= cutoff else (None, None)


def generate_random_strings(seed, count, alphabet, max_length):
    rng = random.Random(seed)
    texts = (
        "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
        for _ in range(count)
    )
    return sorted(set(texts))


def is_within_one_edit(a, b):
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    return (
        a[1:] == b[1:]
        or a[1:] == b
        or a == b[1:]
        or (a[:2] == b[1::-1] and a[2:] == b[2:])
    )


def brute_force_typo_clusters(counts):
    clusters = {text: {text} for text in counts}
    for a, b in itertools.combinations(counts, 2):
        if clusters[a] is not clusters[b] and is_within_one_edit(a, b):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return sorted(
        (
            text,
            counts[text],
            min(cluster, key=lambda name: (-counts[name], name)),
            len(cluster),
        )
        for text, cluster in clusters.items()
    )


def test_standardize_region(spark):
    expected = {"north": "North", "\tSOUTH\xa0": "South", "East": "East"}
    expected |= dict.fromkeys(["Nrth", "N", "north east", "Wést", "", None])
    df = cells(spark, expected).selectExpr("cell", "cell AS region")
    assert dict(standardize_region(df).collect()) == expected


def test_standardize_product(spark):
    variants_by_result = {
        ("Oil", "rule"): [
            "Palm",
            "veg.",
            "O-I-L",
            "oyl",
            "parboiled rice",
            "vegan beans",
        ],
        ("Rice", "rule"): [
            "RICE 50kg",
            "r.i.c.e",
            "rce",
            "rcie",
            "price",
            "x" * 5_000 + "rice",
        ],
        ("Beans", "rule"): ["bean", "bens", "beens"],
        ("Garri", "rule"): ["gari", "sugar"],
        ("Yam", "rule"): ["Yams"],
        ("Rice", "fuzzy"): ["ric", "rise"],
        ("Beans", "fuzzy"): ["baens"],
        ("Garri", "fuzzy"): ["grri"],
        ("Yam", "fuzzy"): ["ym", "yàm"],
        ("Oil", "fuzzy"): ["ol"],
        (None, None): ["yan", "maize", "p a l m", "???", "nan", "", None],
    }
    expected = {
        text: result
        for result, variants in variants_by_result.items()
        for text in variants
    }
    df = cells(spark, expected).selectExpr("cell", "cell AS product")
    assert {
        text: tuple(rest) for text, *rest in standardize_product(df).collect()
    } == expected


def test_standardize_product_with_custom_rules(spark):
    rules = [ProductRule("Baker's Flour", words=("b/f",)), ProductRule("Laptop")]
    standardized_df = standardize_product(
        cells(spark, ["B/F", "bakers flur", "lpatop", "Rice"]), "cell", rules
    )
    assert [row.cell for row in standardized_df.collect()] == [
        "Baker's Flour",
        "Baker's Flour",
        "Laptop",
        None,
    ]


@pytest.mark.parametrize("cutoff", [0.3, 0.75])
def test_jvm_similarity_matches_difflib(spark, cutoff):
    names = ["garri", "abab", "baaba", "rig", "barrage"]
    texts = generate_random_strings(3, 3_000, "abgri", 8)
    matched_df = cells(spark, texts).select(
        "cell", fuzzy_match_name("cell", names, cutoff).alias("best")
    )
    assert collect_sorted(matched_df, "cell", "best.similarity", "best.name") == [
        (text, *brute_force_best_match(text, names, cutoff)) for text in texts
    ]


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0], ids=["broadcast", "joined"])
def test_vocabulary_matching_equals_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(vocabulary, "BROADCAST_VOCABULARY_BYTES", broadcast_bytes)
    long_name = "the very long name " * 15
    names = [*generate_random_strings(4, 150, f"abc^$ {EMOJI}", 12), long_name]
    texts = [
        *generate_random_strings(5, 400, f"abc^$ {EMOJI}", 12),
        long_name.replace("long", "lnog"),
    ]
    matched_df = vocabulary.match_vocabulary(
        cells(spark, texts).toDF("spelling"), cells(spark, names).toDF("spelling")
    )
    assert collect_sorted(matched_df, "spelling", "similarity", "matched_name") == [
        (text, *brute_force_best_match(text, names)) for text in sorted(texts)
    ]


def test_candidate_generation_prunes_most_pairs(spark, medium_dir):
    raw_spellings_df, vocabulary_df = (
        vocabulary.count_spellings(
            spark.read.parquet(f"{medium_dir}/{filename}"), "product_name"
        )
        for filename in ("raw_transactions.parquet", "revenue_data.parquet")
    )
    unmatched_df = raw_spellings_df.join(vocabulary_df, "spelling", "left_anti")
    pairs_df = vocabulary.find_candidate_pairs(
        unmatched_df, vocabulary_df.selectExpr("spelling AS matched_name"), 0.75
    )
    assert 0 < pairs_df.count() < 0.05 * unmatched_df.count() * vocabulary_df.count()


def test_empty_vocabulary_matches_nothing(spark):
    spellings_df = cells(spark, ["desk"]).toDF("spelling")
    assert collect_sorted(
        vocabulary.match_vocabulary(spellings_df, spellings_df.limit(0))
    ) == [("desk", None, None)]


def test_typo_clusters_equal_brute_force(spark):
    rng = random.Random(6)
    texts = [
        *generate_random_strings(7, 500, f"abé {EMOJI}", 9),
        "x" * 3_000 + "yz",
        "x" * 3_000 + "zy",
    ]
    counts = {text: rng.randint(1, 3) for text in texts}
    clustered_df = group_spellings(
        frame(spark, "spelling string, row_count bigint", counts.items())
    )
    assert collect_sorted(clustered_df) == brute_force_typo_clusters(counts)


def test_customer_spelling_counts_deduplicate_by_row_id(spark, awkward_dir):
    raw_df = spark.read.parquet(f"{awkward_dir}/raw_transactions.parquet")
    guest_count = (
        raw_df.filter("customer_full_name = 'Guest'")
        .select("row_id")
        .distinct()
        .count()
    )
    actual = collect_sorted(spellings.link_customer_spellings(spark, awkward_dir))
    counts = {text: count for text, count, _, _ in actual}
    assert counts["guest"] == guest_count
    assert actual == brute_force_typo_clusters(counts)


def test_connected_components_handles_chain_and_star_graphs_without_broadcast(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(-1, -n) for n in range(2, 500)]
        + [(999, 999)]
    )
    with session_settings(spark, {joins.BROADCAST_SETTING: "5000"}):
        components_df = connected_components(
            frame(spark, "node bigint, other bigint", edges)
        )
    nodes_by_component = {}
    for node, component in collect_sorted(components_df):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(-499, 0)),
        list(range(301)),
    ]
