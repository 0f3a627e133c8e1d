"""Language identification with hyperdimensional profiles.

Each letter is assigned a random vector of +1 and -1 values. An n-gram's vector is the elementwise
product of its letters' vectors, each rotated by its position in the n-gram. A text's profile is the
sum of its n-gram vectors, and a language's prototype is the sum over all its texts; both weight an
n-gram by the square root of its count. The predicted language is the one whose prototype has the
highest cosine similarity to the text's profile. See Joshi, Halseth and Kanerva, "Language Geometry
Using Random Indexing" (2016).

The vectors are derived from code points, so any script works without a fixed alphabet.
"""

import hashlib
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, lit, pmod

from tallymill.llm.batches import slice_batches_by_text_size, iter_text_slices
from tallymill.llm.frames import column

UNDETERMINED = "und"

_SPACE_CODE_POINT = ord(" ")
_LETTER_BITS = 21
_NUM_CODE_POINTS = 0x110000
_PARTITIONS_PER_LANGUAGE = 16

# Maximum number of bits that can be summed without overflowing a uint8.
_NGRAM_BATCH_SIZE = 255


@dataclass(frozen=True)
class LanguageSettings:
    """Model settings. N-grams have 1 to 3 letters; fitting fails above ``max_languages`` labels."""

    dimensions: int = 2048
    gram_letters: int = 3
    max_languages: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions % 8 or not 1 <= self.gram_letters <= 3:
            raise ValueError(
                "dimensions must be a multiple of 8, and n-grams 1 to 3 letters long"
            )


class LanguageModel(NamedTuple):
    """Language labels in ascending order and their L2-normalized prototypes."""

    languages: list[str]
    prototypes: np.ndarray
    settings: LanguageSettings

    def identify(self, text: Column) -> Column:
        """Predict the language from the full text, returning a struct of ``lang`` and ``score``.

        The score is the cosine similarity clipped at 0. Ties go to the first language. Null texts
        and texts without letters get ``und`` and 0, as do all texts if the model has no languages.
        """

        def identify_batch(texts: pa.Array) -> pa.Array:
            labels = [UNDETERMINED] * len(texts)
            scores = np.zeros(len(texts))
            for row, profile in (
                _iter_text_profiles(texts, self.settings) if self.languages else ()
            ):
                cosines = self.prototypes @ profile / max(np.linalg.norm(profile), 1)
                labels[row], scores[row] = (
                    self.languages[cosines.argmax()],
                    cosines.max(),
                )
            fields = [pa.array(labels, pa.string()), pa.array(scores.clip(0, 1))]
            return pa.StructArray.from_arrays(fields, ["lang", "score"])

        return arrow_udf(identify_batch, "struct<lang: string, score: double>")(text)


def fit_language_model(
    documents: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a prototype vector for each language from all of its texts.

    Rows with a null language or no letters are skipped, and duplicate rows are counted each time.
    Other columns are ignored. N-gram counts are pre-aggregated before the shuffle, so a language
    that dominates the corpus does not cause skew.
    """
    labelled = documents.select(
        column(text_col).alias("text"), column(lang_col).cast("string").alias("lang")
    ).dropna()

    def bundle_partition(counts: pa.Table) -> pa.Table:
        ngrams = counts["gram"].to_numpy()
        vector = _ItemMemory(settings, ngrams).bundle(
            ngrams, counts["count"].to_numpy()
        )
        return pa.table({"lang": counts["lang"][:1], "vector": [vector]})

    zeros = f"array_repeat(0D, {settings.dimensions})"
    sum_expr = f"aggregate(parts, {zeros}, (total, part) -> zip_with(total, part, (a, b) -> a + b))"
    lang_vectors = (
        labelled.mapInArrow(
            partial(_count_ngrams, settings), "lang string, gram long, count long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("part", pmod(F.hash("gram"), lit(_PARTITIONS_PER_LANGUAGE)))
        .groupBy("lang", "part")
        .applyInArrow(bundle_partition, "lang string, vector array<double>")
        .groupBy("lang")
        .agg(collect_list("vector").alias("parts"))
        .selectExpr("lang", f"{sum_expr} AS vector")
        .orderBy("lang")
        .limit(settings.max_languages + 1)
        .toArrow()
    )
    if lang_vectors.num_rows > settings.max_languages:
        raise ValueError(f"{lang_col} has more than {settings.max_languages} values")
    sums = (
        lang_vectors["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, settings.dimensions)
    )
    norms = np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
    return LanguageModel(lang_vectors["lang"].to_pylist(), sums / norms, settings)


class _ItemMemory:
    """Lookup table of letter vectors, in every rotation, for the given n-grams.

    Vectors are stored as packed bits, with a set bit encoding -1, so binding is an XOR.
    """

    def __init__(self, settings: LanguageSettings, ngrams: np.ndarray):
        self._settings = settings
        present = np.zeros(_NUM_CODE_POINTS, bool)
        for letters in self._letters_of(ngrams):
            present[letters] = True
        self._numbers = np.cumsum(present, dtype=np.int32) - 1
        random_bytes = b"".join(
            hashlib.shake_128(f"{settings.seed}:{letter}".encode()).digest(
                settings.dimensions // 8
            )
            for letter in np.flatnonzero(present)
        )
        bits = np.unpackbits(np.frombuffer(random_bytes, np.uint8)).reshape(
            -1, settings.dimensions
        )
        self._rotated = [
            np.packbits(np.roll(bits, position, axis=1), axis=1)
            for position in range(settings.gram_letters)
        ]

    def bundle(self, ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the weighted sum of n-gram vectors. Integer weights keep it exact in any order."""
        weights = np.sqrt(counts).round().astype(np.int64)
        ngram_vectors = np.zeros(
            (len(ngrams), self._settings.dimensions // 8), np.uint8
        )
        for vectors, letters in zip(self._rotated, self._letters_of(ngrams)):
            ngram_vectors ^= vectors[self._numbers[letters]]
        negatives = np.zeros(self._settings.dimensions)
        # Process the weights one bit at a time so the sums use fast uint8 arithmetic.
        for bit_index in range(int(weights.max()).bit_length()):
            selected = ngram_vectors[weights >> bit_index & 1 == 1]
            for start in range(0, len(selected), _NGRAM_BATCH_SIZE):
                bits = np.unpackbits(
                    selected[start : start + _NGRAM_BATCH_SIZE], axis=1
                )
                negatives += bits.sum(axis=0, dtype=np.uint8) * 2.0**bit_index
        return weights.sum() - 2 * negatives

    def _letters_of(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        for position in range(self._settings.gram_letters):
            yield ngrams >> (position * _LETTER_BITS) & ((1 << _LETTER_BITS) - 1)


def _extract_ngrams(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's n-grams as packed code points, with single spaces around its words."""
    lowered = pc.utf8_lower(texts.fill_null("")).to_pylist()
    encoded = [
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4") for text in lowered
    ]
    present = np.zeros(_NUM_CODE_POINTS, bool)
    for code_points in encoded:
        present[code_points] = True
    is_letter = np.zeros(_NUM_CODE_POINTS, bool)
    char_map = np.full(_NUM_CODE_POINTS, _SPACE_CODE_POINT)
    for code_point in np.flatnonzero(present):
        category = unicodedata.category(chr(code_point))[0]
        is_letter[code_point] = category == "L"
        if category in "LM":
            char_map[code_point] = code_point

    ngrams = []
    for code_points in encoded:
        letters = char_map.take(code_points)
        keep_mask = letters != _SPACE_CODE_POINT
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[0] = True
        letters = letters[keep_mask]
        count = len(letters) - width + 1 if is_letter.take(code_points).any() else 0
        ngrams.append(
            sum(letters[i : i + count] << (i * _LETTER_BITS) for i in range(width))
        )
    return ngrams


def _iter_text_profiles(
    texts: pa.Array, settings: LanguageSettings
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the row index and profile of each text that contains a letter."""
    for row_slice in iter_text_slices(texts):
        ngram_counts = [
            np.unique(ngrams, return_counts=True)
            for ngrams in _extract_ngrams(texts[row_slice], settings.gram_letters)
        ]
        item_memory = _ItemMemory(
            settings, np.concatenate([ngrams for ngrams, _ in ngram_counts])
        )
        for row, (ngrams, counts) in enumerate(ngram_counts, row_slice.start):
            if len(ngrams):
                yield row, item_memory.bundle(ngrams, counts)


def _count_ngrams(
    settings: LanguageSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_text_size(batches):
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            all_ngrams = np.concatenate(_extract_ngrams(texts, settings.gram_letters))
            ngrams, counts = np.unique(all_ngrams, return_counts=True)
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "count": counts}
            )
