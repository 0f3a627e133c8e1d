"""Deterministic hash-based sampling.

Rows are selected by a hash of the seed, the sample's purpose and the row key, so results are
unaffected by row order, partitioning or task retries.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

DEFAULT_SEED = 42
DEFAULT_SAMPLE_SIZE = 200

# Samples up to this size use a top-k over about twice as many rows, prefiltered by a hash threshold.
TOP_K_ROWS = 1_000

_BITS_PER_PASS = 9
_FINALISTS = 2_000


def uniform_draw(keys: Sequence[str], purpose: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform value in [0, 1) per row. Draws for different purposes are independent."""
    return shiftrightunsigned(_sampling_hash(keys, purpose, seed)["high"], 11) / 2**53


def sample_exact_n(
    rows: DataFrame,
    keys: Sequence[str],
    size: int = DEFAULT_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or return all rows if there are fewer.

    ``keys`` must be unique. ``rows`` is read more than once, so it should be a scan.
    """
    if size <= TOP_K_ROWS:
        row_hash = _sampling_hash(keys, "_sampled", seed)
        # The probability that this fraction yields fewer than `size` rows is below 1e-40.
        fraction = (2 * size + 200) / max(rows.count(), 1)
        candidates_df = rows.filter(row_hash["high"] <= (fraction - 0.5) * 2.0**64)
        return candidates_df.orderBy(row_hash["high"], row_hash["low"]).limit(size)
    flagged_df = with_sample_flags(
        rows, keys, {"_sampled": Fraction(1)}, seed, out_of=size
    )
    return flagged_df.filter("_sampled").drop("_sampled")


def with_sample_flags(
    rows: DataFrame,
    keys: Sequence[str],
    sample_fractions: Mapping[str, Fraction],
    seed: int = DEFAULT_SEED,
    out_of: int | None = None,
) -> DataFrame:
    """Add a boolean column per ``sample_fractions`` entry, true for exactly that fraction of rows.

    The sample size is the fraction of ``out_of`` (by default the row count), rounded down. Samples
    are uniform and independent. ``keys`` must be unique; only those columns are read to find each
    sample's hash threshold, and the rows themselves are neither sorted nor shuffled.
    """
    row_hashes = {name: _sampling_hash(keys, name, seed) for name in sample_fractions}
    thresholds = _find_hash_thresholds(rows, row_hashes, sample_fractions, out_of)

    def is_sampled(name: str) -> Column:
        if name not in thresholds:
            return lit(False)
        high, low = thresholds[name]
        row_hash = row_hashes[name]
        return (row_hash["high"] < high) | (
            (row_hash["high"] == high) & (row_hash["low"] <= low)
        )

    return rows.withColumns({name: is_sampled(name) for name in sample_fractions})


def _sampling_hash(keys: Sequence[str], purpose: str, seed: int) -> Column:
    """Return a 128-bit row hash, since 64-bit hashes collide at a trillion rows."""
    hash_parts = (
        xxhash64(lit(f"{seed}:{purpose}:{part}"), *keys).alias(part)
        for part in ("high", "low")
    )
    return struct(*hash_parts)


def _find_hash_thresholds(
    rows: DataFrame,
    row_hashes: Mapping[str, Column],
    sample_fractions: Mapping[str, Fraction],
    out_of: int | None,
) -> dict[str, tuple[int, int]]:
    """Find each sample's k-th smallest hash by radix selection on the leading bits.

    Each pass collects 512 bucket counts per sample and narrows the search to one bucket. One pass
    handles a million rows, and four handle a trillion. Empty samples are omitted.
    """
    hash_structs = (
        struct(lit(name).alias("pick"), row_hash.alias("ticket"))
        for name, row_hash in row_hashes.items()
    )
    candidates_df = rows.select(inline(array(*hash_structs))).select("pick", "ticket.*")
    ranks = None
    for shift in range(64 - _BITS_PER_PASS, 0, -_BITS_PER_PASS):
        bucket = shiftright("high", shift)
        histograms = _collect_histograms(candidates_df, bucket)
        if ranks is None:
            ranks = _compute_sample_sizes(histograms, sample_fractions, out_of)
        if not ranks:
            return {}
        in_target_bucket = lit(False)
        max_bucket_size = 0
        for name in ranks:
            (target_bucket,), size, ranks[name] = _find_bucket_by_rank(
                histograms[name], ranks[name]
            )
            in_target_bucket |= (col("pick") == name) & (bucket == target_bucket)
            max_bucket_size = max(max_bucket_size, size)
        candidates_df = candidates_df.filter(in_target_bucket)
        if max_bucket_size <= _FINALISTS:
            break
    hash_counts = _collect_histograms(candidates_df, col("high"), col("low"))
    return {
        name: _find_bucket_by_rank(hash_counts[name], rank)[0]
        for name, rank in ranks.items()
    }


def _collect_histograms(
    candidates_df: DataFrame, *bucket_columns: Column
) -> dict[str, dict[tuple, int]]:
    histograms = defaultdict(dict)
    for sample_name, *bucket, count in (
        candidates_df.groupBy("pick", *bucket_columns).count().collect()
    ):
        histograms[sample_name][tuple(bucket)] = count
    return histograms


def _compute_sample_sizes(
    histograms: Mapping[str, Mapping[tuple, int]],
    sample_fractions: Mapping[str, Fraction],
    out_of: int | None,
) -> dict[str, int]:
    sizes = {}
    for name, histogram in histograms.items():
        row_count = sum(histogram.values())
        requested_size = math.floor(
            sample_fractions[name] * (row_count if out_of is None else out_of)
        )
        if requested_size > 0:
            sizes[name] = min(requested_size, row_count)
    return sizes


def _find_bucket_by_rank(
    histogram: Mapping[tuple, int], rank: int
) -> tuple[tuple, int, int]:
    """Return the bucket containing the item at ``rank``, its size, and the item's rank within it."""
    for bucket, size in sorted(histogram.items()):
        if rank <= size:
            return bucket, size, rank
        rank -= size
    raise RuntimeError("the rows changed while they were being picked")
