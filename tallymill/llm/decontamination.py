"""Find benchmark passages in a corpus using a prefix-filtered join on word shingles.

A *window* is a sequence of consecutive words from a benchmark item. A document that contains a
window contains all of its shingles, so with shingles ordered by ascending corpus frequency, the
prefix filter needs only the window's rarest shingle. That shingle's position in the document
determines where the window would start. If the window is within the document's bounds, the
candidate passage is verified against the benchmark windows by exact match.

Only built-in Spark functions are used. The corpus is scanned twice, and its texts are not shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    lit,
    pmod,
    posexplode_outer,
    struct,
    when,
    xxhash64,
)

from tallymill.llm.frames import (
    BROADCAST_BYTES,
    alphanumeric_words,
    join_lookup,
    column,
    filter_by_id,
)
from tallymill.operators.joins import estimate_memory_bytes
from tallymill.workspace import materialize

_DOCUMENT_KEY = ("doc_id", "text_hash", "n_words")


@dataclass(frozen=True)
class DecontaminationSettings:
    """Settings for benchmark decontamination. Only ``window_words`` affects the result.

    A shingle table larger than ``block_bytes`` is broadcast in blocks, with one pass per block.
    """

    window_words: int = 10
    shingle_words: int = 3
    block_bytes: int = BROADCAST_BYTES

    def __post_init__(self) -> None:
        if min(self.window_words, self.shingle_words) < 1:
            raise ValueError("a window and a shingle each need at least one word")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find the words in each document that are covered by a matching benchmark window.

    ``benchmark`` has ``item_id`` and ``text``; an item shorter than a window is treated as a single
    window. The result has ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` (sorted, as strings) and
    ``spans``, the ranges of matched words as zero-based ``start`` and exclusive ``end``.

    Null texts and texts without words never match, and long texts are not truncated. An item with a
    null id can match, but is omitted from ``item_ids``. Rows with the same id and text produce one
    result row; a null document id is treated like any other id. Other columns are ignored, and an
    empty benchmark matches nothing.
    """
    corpus = documents.select(
        column(id_col).alias("doc_id"),
        xxhash64(column(text_col)).alias("text_hash"),
        alphanumeric_words(column(text_col)).alias("words"),
    )
    windows = materialize(_build_benchmark_windows(benchmark, settings), "windows")
    widths = sorted(row.width for row in windows.select("width").distinct().collect())
    corpus_shingles = _explode_shingles(corpus, widths or [1])
    prefixes = materialize(
        _select_prefix_shingles(windows, corpus_shingles, widths or [1], settings),
        "prefixes",
    )

    candidates = reduce(
        DataFrame.union,
        (
            _find_candidate_passages(corpus_shingles, block)
            for block in _split_broadcast_blocks(prefixes, settings)
        ),
    )
    verified = join_lookup(
        candidates, windows.select("passage", "item_ids"), ["passage"], "left"
    )
    return _summarize_matches(verified)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows containing a benchmark window, checking rows that share an id independently."""
    key = struct(column(id_col).alias("id"), xxhash64(column(text_col)).alias("text"))
    keyed_docs = documents.select(key.alias("key"), struct("*").alias("row"))
    texts = keyed_docs.select("key", col("row").getField(text_col).alias("text"))
    contaminated = find_contamination(texts, benchmark, settings, id_col="key").filter(
        "n_hit > 0"
    )
    return filter_by_id(
        keyed_docs, "key", contaminated.select("doc_id"), keep=False
    ).select("row.*")


def _build_benchmark_windows(
    benchmark: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    """Return each distinct window as a string, with its item ids and shingle width."""
    size = settings.window_words
    return (
        benchmark.select(
            col("item_id").cast("string"),
            alphanumeric_words(col("text")).alias("words"),
        )
        .filter("size(words) > 0")
        .selectExpr(
            "*", f"explode(sequence(1, greatest(size(words) - {size} + 1, 1))) AS start"
        )
        .selectExpr(
            "item_id",
            f"array_join(slice(words, start, {size}), ' ') AS passage",
            f"least(size(words), {size}, {settings.shingle_words}) AS width",
        )
        .groupBy("passage", "width")
        .agg(collect_set("item_id").alias("item_ids"))
    )


def _explode_shingles(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Add ``place``, ``width`` and ``shingle``, the hash of ``width`` words starting at ``place``.

    Rows without words are kept with a null ``place``. The output should be consumed in the same
    whole-stage codegen stage, where ``words`` is referenced rather than copied.
    """

    def hash_shingle(width: int) -> Column:
        return xxhash64(
            lit(width), *(get("words", col("place") + i) for i in range(width))
        )

    exploded = df.select("*", posexplode_outer("words").alias("place", "word")).drop(
        "word"
    )
    width = lit(widths[0]) if len(widths) == 1 else explode(lit(list(widths)))
    shingle_hash = coalesce(*(when(col("width") == w, hash_shingle(w)) for w in widths))
    return exploded.withColumn("width", width).withColumn("shingle", shingle_hash)


def _select_prefix_shingles(
    windows: DataFrame,
    corpus_shingles: DataFrame,
    widths: Sequence[int],
    settings: DecontaminationSettings,
) -> DataFrame:
    """Select each window's rarest shingle, with its ``offset`` and the window's ``length``."""
    tokenized = windows.selectExpr(
        "passage", "width AS own_width", "split(passage, ' ') AS words"
    )
    window_shingles = (
        _explode_shingles(tokenized, widths)
        .filter("width = own_width AND place + width <= size(words)")
        .selectExpr("passage", "shingle", "place AS offset", "size(words) AS length")
    )
    distinct_shingles = materialize(
        window_shingles.select("shingle").distinct(), "shingles"
    )
    occurrences = reduce(
        DataFrame.union,
        (
            corpus_shingles.join(block, "shingle").select("shingle")
            for block in _split_broadcast_blocks(distinct_shingles, settings)
        ),
    )
    return (
        join_lookup(
            window_shingles, occurrences.groupBy("shingle").count(), ["shingle"], "left"
        )
        .fillna({"count": 0})
        .groupBy("passage")
        .agg(F.min(struct("count", "shingle", "offset", "length")).alias("rarest"))
        .filter("rarest.count > 0")
        .select("rarest.shingle", "rarest.offset", "rarest.length")
        .distinct()
    )


def _split_broadcast_blocks(
    shingles: DataFrame, settings: DecontaminationSettings
) -> list[DataFrame]:
    """Split a materialized shingle table into broadcast blocks based on its estimated size."""
    num_blocks = max(
        1, math.ceil(estimate_memory_bytes(shingles) / settings.block_bytes)
    )
    block_id = pmod("shingle", lit(num_blocks))
    return [broadcast(shingles.filter(block_id == i)) for i in range(num_blocks)]


def _find_candidate_passages(
    corpus_shingles: DataFrame, prefixes: DataFrame
) -> DataFrame:
    """Extract the passage around each prefix shingle whose window fits within the document.

    Each document's first position is also kept, so that clean documents appear in the result.
    """
    start = col("place") - col("offset")
    in_bounds = (start >= 0) & (start + col("length") <= F.size("words"))
    passage = array_join(F.slice("words", start + 1, col("length")), " ")
    return (
        corpus_shingles.join(prefixes, "shingle", "left")
        .filter(in_bounds | (coalesce("place", lit(0)) == 0))
        .withColumn("n_words", F.size("words").cast("bigint"))
        .select(
            *_DOCUMENT_KEY,
            start.alias("start"),
            "length",
            when(in_bounds, passage).alias("passage"),
        )
    )


def _summarize_matches(verified: DataFrame) -> DataFrame:
    occurrence = when(col("item_ids").isNotNull(), struct("start", "length"))
    positions_sql = (
        "flatten(transform(found, o -> sequence(o.start, o.start + o.length - 1)))"
    )
    return (
        verified.groupBy(*_DOCUMENT_KEY)
        .agg(
            collect_list(occurrence).alias("found"),
            collect_set("item_ids").alias("items"),
        )
        .selectExpr("*", f"sort_array(array_distinct({positions_sql})) AS hit")
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(hit)) AS n_hit",
            "sort_array(array_distinct(flatten(items))) AS item_ids",
            """zip_with(
                filter(hit, (place, i) -> NOT get(hit, i - 1) <=> place - 1),
                filter(hit, (place, i) -> NOT get(hit, i + 1) <=> place + 1),
                (first, last) -> named_struct('start', first, 'end', last + 1)) AS spans""",
        )
    )
