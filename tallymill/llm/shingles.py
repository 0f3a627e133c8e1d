"""Word shingle sets, with each shingle represented as a 64-bit hash."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallymill.llm.batches import find_run_starts, split_words, iter_text_slices

# 2**64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``shingle_size``-word shingles.

    Texts are split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than
    ``shingle_size`` words yields a single shingle. Nulls and texts without words yield none.
    """
    return [
        shingles
        for row_slice in iter_text_slices(texts)
        for shingles in _shingle_sets_for_slice(texts[row_slice], shingle_size)
    ]


def _shingle_sets_for_slice(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )

    # Zero padding after each text separates it from the next and completes a short text's shingle.
    word_counts = np.bincount(words.rows, minlength=len(texts))
    padded_hashes = np.zeros(
        len(words.codes) + shingle_size * (len(texts) + 1), np.uint64
    )
    padded_hashes[np.arange(len(words.codes)) + shingle_size * words.rows] = (
        word_hashes[words.codes]
    )
    hashes = np.zeros(len(padded_hashes) - shingle_size, np.uint64)
    for shift in range(shingle_size):
        hashes += padded_hashes[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    hashes ^= hashes >> np.uint64(32)

    starts = np.cumsum(word_counts + shingle_size) - word_counts - shingle_size
    lengths = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    shingles_per_text = []
    for start, length in zip(starts.tolist(), lengths.tolist()):
        sorted_hashes = np.sort(hashes[start : start + length])
        shingles_per_text.append(sorted_hashes[find_run_starts(sorted_hashes)])
    return shingles_per_text


def hash_partition(values: np.ndarray, num_partitions: int) -> np.ndarray:
    """Hash 64-bit values to evenly distributed partition ids, regardless of input patterns."""
    hashes = values.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(32)
    return (hashes * np.uint64(num_partitions) >> np.uint64(32)).view(np.int64)
