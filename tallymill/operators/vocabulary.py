"""Fuzzy match spellings against a large vocabulary using Ratcliff/Obershelp similarity.

Exact matches are resolved with a join, and only the remaining distinct spellings are scored. Both
candidate pruning strategies are lossless: they skip only pairs that cannot be the best match.
"""

import sys
from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    inline,
    lit,
    log,
    lower,
    row_number,
    sequence,
    struct,
)

from tallymill.functions.similarity import SIMILARITY_CUTOFF
from tallymill.functions.text import clean_text
from tallymill.operators.joins import (
    estimate_memory_bytes,
    salted_join,
    broadcast_or_salted_join,
)
from tallymill.operators.rows import with_pushdown_barrier, spread
from tallymill.schemas import to_ddl
from tallymill.workspace import materialize, temporary_tables

# Maximum vocabulary size to broadcast, roughly 10,000 names.
BROADCAST_VOCABULARY_BYTES = 2**20

_LETTER_CLASSES = 64
_LETTER_MASKS = 6
_BAND_RATIO = 1.5
_BIGRAM = ["bigram", "occurrence"]
_MATCH_TYPES = {"spelling": "string", "similarity": "double", "matched_name": "string"}

# Pickle the scoring functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_spellings(rows: DataFrame, column: str) -> DataFrame:
    """Return ``(spelling, row_count)`` for each normalized, lowercased value of ``column``."""
    value_counts = rows.groupBy(column).agg(count("*").alias("row_count"))
    normalized = value_counts.select(
        lower(clean_text(column)).alias("spelling"), "row_count"
    )
    non_null = with_pushdown_barrier(normalized, ["spelling"]).dropna(
        subset=["spelling"]
    )
    return non_null.groupBy("spelling").agg(F.sum("row_count").alias("row_count"))


def match_vocabulary(
    spellings: DataFrame, vocabulary: DataFrame, cutoff: float = SIMILARITY_CUTOFF
) -> DataFrame:
    """Add the best match as ``matched_name`` and its ``similarity``, or nulls below ``cutoff``.

    Both inputs must have a ``spelling`` column of distinct, non-empty values. Ties go to the last
    name in code point order. ``cutoff`` must be at least 2/3, because below that matching strings
    are not guaranteed to share a bigram.
    """
    if not 2 / 3 <= cutoff <= 1:
        raise ValueError(f"cutoff must lie between 2/3 and 1, not {cutoff}")
    with temporary_tables() as persist_result:
        names = materialize(
            vocabulary.selectExpr("spelling AS matched_name"), "vocabulary"
        )
        joined = spellings.join(names, col("spelling") == col("matched_name"), "left")
        joined = materialize(joined, "spellings")
        exact_matches = joined.filter("matched_name IS NOT NULL").withColumn(
            "similarity", lit(1.0)
        )
        unmatched = joined.filter("matched_name IS NULL").drop("matched_name")
        can_broadcast = estimate_memory_bytes(names) <= BROADCAST_VOCABULARY_BYTES
        match_fn = _match_by_letter_counts if can_broadcast else _match_by_rare_bigrams
        return persist_result(
            exact_matches.unionByName(match_fn(unmatched, names, cutoff)), "matches"
        )


def _similarity_ratio(name: str, spelling: str) -> float:
    return SequenceMatcher(None, name, spelling, autojunk=False).ratio()


def _letter_counts(text: str) -> np.ndarray:
    buckets = np.fromiter(map(ord, text), np.int64, len(text)) % _LETTER_CLASSES
    return np.bincount(buckets, minlength=_LETTER_CLASSES).astype(np.int32)


def _match_by_letter_counts(
    unknown: DataFrame, names: DataFrame, cutoff: float
) -> DataFrame:
    """Match against a broadcast vocabulary, pruning candidates by letter counts.

    Letter overlap gives an upper bound on similarity. Names are scored in descending bound order,
    stopping once no remaining name can beat the best match.
    """
    sc = unknown.sparkSession.sparkContext
    broadcast_names = sc.broadcast([name for (name,) in names.collect()])

    def add_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = broadcast_names.value
        letter_counts = np.array([_letter_counts(name) for name in vocabulary]).reshape(
            -1, _LETTER_CLASSES
        )
        lengths = letter_counts.sum(axis=1)

        def find_best_match(spelling: str) -> tuple[float | None, str | None]:
            overlap = np.minimum(letter_counts, _letter_counts(spelling)).sum(axis=1)
            bounds = 2.0 * overlap / (lengths + len(spelling))
            best = (cutoff, "")
            for index in sorted(
                np.flatnonzero(bounds >= cutoff), key=lambda i: -bounds[i]
            ):
                if bounds[index] < best[0]:
                    break
                best = max(
                    best,
                    (_similarity_ratio(vocabulary[index], spelling), vocabulary[index]),
                )
            return best if best[1] else (None, None)

        for batch in batches:
            matches = [
                find_best_match(spelling) for spelling in batch["spelling"].to_pylist()
            ]
            batch = batch.append_column(
                "matched_name", pa.array([m[1] for m in matches], "string")
            )
            yield batch.append_column(
                "similarity", pa.array([m[0] for m in matches], "double")
            )

    schema = f"{unknown.schema.toDDL()}, matched_name string, similarity double"
    return spread(unknown, "spelling").mapInArrow(add_matches, schema)


def _match_by_rare_bigrams(
    unknown: DataFrame, names: DataFrame, cutoff: float
) -> DataFrame:
    """Find each spelling's best match among the pairs from :func:`find_candidate_pairs`.

    Candidates are scored in descending upper bound order, skipping any that cannot beat the
    current best match.
    """

    def find_best_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best_by_spelling: dict[str, tuple[float, str]] = {}
            for spelling, name, bound in zip(*batch.to_pydict().values()):
                best = best_by_spelling.get(spelling, (cutoff, ""))
                if (bound, name) > best and (
                    candidate := (_similarity_ratio(name, spelling), name)
                ) > best:
                    best_by_spelling[spelling] = candidate
            rows = [(spelling, *match) for spelling, match in best_by_spelling.items()]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_MATCH_TYPES))
            )

    best_matches = (
        find_candidate_pairs(unknown, names, cutoff)
        .sortWithinPartitions("spelling", desc("bound"))
        .mapInArrow(find_best_matches, to_ddl(_MATCH_TYPES))
        .groupBy("spelling")
        .agg(F.max(struct("similarity", "matched_name")).alias("best"))
        .select("spelling", "best.*")
    )
    return unknown.join(best_matches, "spelling", "left")


def find_candidate_pairs(
    spellings: DataFrame, names: DataFrame, cutoff: float
) -> DataFrame:
    """Return the ``(spelling, matched_name)`` pairs whose similarity could reach ``cutoff``.

    ``bound`` is an upper bound on each pair's similarity. Candidates must share a length band, one
    of their rarer bigrams (prefix filtering) and enough letters. All three filters run in the JVM,
    and frequent bigrams are salted to mitigate join skew.
    """
    inputs = {"spelling": spellings, "matched_name": names}
    bigrams = {column: _extract_bigrams(df, column) for column, df in inputs.items()}
    all_bigrams = bigrams["spelling"].union(bigrams["matched_name"])
    counts = materialize(all_bigrams.groupBy(*_BIGRAM).count(), "bigrams")
    counts_bytes = estimate_memory_bytes(counts)

    def select_rare_bigrams(column: str) -> DataFrame:
        # Each unmatched character breaks at most one shared bigram, so strings of lengths a and b
        # that reach the cutoff share more than (1.5 * cutoff - 1) * (a + b) bigrams. They still
        # share at least one after each drops that many of its most frequent bigrams.
        num_to_drop = floor(F.length(column) * (3 * cutoff - 2) / (2 - cutoff))
        frequency_window = Window.partitionBy(column).orderBy(desc("count"), *_BIGRAM)
        with_counts = broadcast_or_salted_join(
            bigrams[column], counts, _BIGRAM, "inner", counts_bytes
        )
        return materialize(
            with_counts.withColumn("rank", row_number().over(frequency_window))
            .filter(col("rank") > num_to_drop)
            .groupBy(column)
            .agg(collect_list(struct(*_BIGRAM)).alias("bigrams"))
            .select("*", _letter_masks(column).alias(f"{column}_letters"))
            .select(column, f"{column}_letters", inline("bigrams")),
            "prefixes",
        )

    def length_band(length: Column) -> Column:
        return floor(log(_BAND_RATIO, length))

    lengths = [F.length(column) for column in inputs]
    max_length_ratio = (2 - cutoff) / cutoff * (1 + 1e-9)
    bands = explode(
        sequence(
            length_band(lengths[0] / max_length_ratio),
            length_band(lengths[0] * max_length_ratio),
        )
    )
    return (
        salted_join(
            select_rare_bigrams("spelling").withColumn("band", bands),
            select_rare_bigrams("matched_name").withColumn(
                "band", length_band(lengths[1])
            ),
            [*_BIGRAM, "band"],
            "inner",
        )
        .select(
            *inputs,
            (2 * _max_shared_letters(*inputs) / (lengths[0] + lengths[1])).alias(
                "bound"
            ),
        )
        .filter(col("bound") >= cutoff)
        .distinct()
    )


def _extract_bigrams(texts: DataFrame, column: str) -> DataFrame:
    """Explode strings into bigrams, with start and end markers, and number each occurrence."""
    positions = texts.selectExpr(
        column, f"explode(sequence(1, length({column}) + 1)) AS place"
    )
    bigrams = positions.selectExpr(
        "*", f"substring(concat('^', {column}, '$'), place, 2) AS bigram"
    )
    occurrence = row_number().over(
        Window.partitionBy(column, "bigram").orderBy("place")
    )
    return bigrams.select(column, "bigram", occurrence.alias("occurrence"))


def _letter_masks(column: str) -> Column:
    """Encode letter counts as bitmasks: bit c of mask n is set if bucket c has over n letters."""
    bits = f"transform(split({column}, ''), c -> shiftleft(1L, ascii(c) % {_LETTER_CLASSES}))"
    carry = (
        "transform(masks, (mask, n) -> mask | (bit & coalesce(get(masks, n - 1), -1L)))"
    )
    return expr(
        f"aggregate({bits}, array_repeat(0L, {_LETTER_MASKS}), (masks, bit) -> {carry})"
    )


def _max_shared_letters(left: str, right: str) -> Column:
    """Return an upper bound on shared letters: the bitmask overlap plus the smaller overflow."""

    def count_bits(mask_template: str) -> str:
        return " + ".join(
            f"bit_count({mask_template.format(n=n)})" for n in range(_LETTER_MASKS)
        )

    overlap = count_bits(f"{left}_letters[{{n}}] & {right}_letters[{{n}}]")
    overflows = (
        f"length({column}) - ({count_bits(column + '_letters[{n}]')})"
        for column in (left, right)
    )
    return expr(f"{overlap} + least({', '.join(overflows)})")
