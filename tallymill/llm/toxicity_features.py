"""Dense features for detecting abusive language, computed over full texts.

Lexicon *terms* are either whole words, marked with a trailing ``$``, or stems: prefixes of four to
eight characters. Stems let a word's weight generalize to its inflections.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.batches import WordBatch, split_words

# Common English insults, always matched regardless of the training labels.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "disgusting",
    "dumb",
    "fuck",
    "fucking",
    "idiot",
    "idiots",
    "imbecile",
    "jerk",
    "loser",
    "losers",
    "moron",
    "morons",
    "pathetic",
    "scum",
    "shit",
    "stupid",
    "trash",
    "worthless",
)

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you",
    "your",
    "yours",
    "yourself",
    "u",
    "ur",
    "du",
    "dich",
    "dir",
    "dein",
    "deine",
    "euch",
    "tu",
    "toi",
    "ton",
    "tes",
    "vous",
    "votre",
    "tú",
    "tus",
    "usted",
    "ustedes",
    "vosotros",
)

# Characters substituted for letters in obfuscated words.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

FEATURE_NAMES = (
    "log_words",
    "insult_density",
    "sure_density",
    "sure_hits",
    "lexicon_density",
    "lexicon_hits",
    "weighted_density",
    "strongest_term",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "shouted_word_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_hit_rate",
)

STEM_LENGTHS = range(4, 9)

_HIGH_CONFIDENCE_WEIGHT = 0.85
_PROXIMITY_WINDOW_WORDS = 5
_INTRAWORD_SYMBOLS = "@$!*"
_OBFUSCATION_PATTERN = r"\pL[013457@$!*]+\pL|^[@$]\pL"


class Lexicon(NamedTuple):
    """Terms weighted by the fraction of their occurrences that are in toxic texts."""

    terms: pa.Array
    weights: np.ndarray

    def weigh(self, normalized_words: pa.Array) -> np.ndarray:
        """Return the maximum term weight for each word, or 0 if no term matches."""
        weights = np.append(self.weights, 0.0)
        term_indices = (
            pc.index_in(terms, self.terms).fill_null(-1)
            for terms in extract_terms(normalized_words)
        )
        return np.max([weights[indices.to_numpy()] for indices in term_indices], axis=0)


class Tokens(NamedTuple):
    """Tokenized words, with a normalized form and an obfuscation flag per vocabulary entry."""

    words: WordBatch
    spellings: pa.Array
    obfuscated: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Split on whitespace and punctuation, lowercase, and normalize leetspeak."""
    delimiters = "".join(
        char for char in string.punctuation if char not in _INTRAWORD_SYMBOLS
    ).encode()
    offsets, content = _get_offsets_and_bytes(texts)
    space_delimited = content.translate(
        bytes.maketrans(delimiters, b" " * len(delimiters))
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(space_delimited)]
    words = split_words(pa.Array.from_buffers(pa.large_string(), len(texts), buffers))

    normalized_words = pc.utf8_lower(pc.ascii_trim(words.vocabulary, "!*")).cast(
        pa.string()
    )
    is_obfuscated = pc.match_substring_regex(normalized_words, _OBFUSCATION_PATTERN)
    deobfuscated = normalized_words.filter(is_obfuscated)
    for symbol, letter in LEETSPEAK_MAP.items():
        deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
    normalized_words = pc.replace_with_mask(
        normalized_words, is_obfuscated, deobfuscated
    )
    return Tokens(words, normalized_words, _to_numpy_mask(is_obfuscated))


def extract_terms(normalized_words: pa.Array) -> Iterator[pa.Array]:
    """Yield the whole-word terms, then the stems of each length (null if a word is too short)."""
    yield pc.binary_join_element_wise(normalized_words, "$", "")
    lengths = pc.utf8_length(normalized_words)
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(normalized_words, 0, length)
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row per text in ``FEATURE_NAMES`` order, with all zeros for null or empty text."""
    (vocabulary, codes, rows), normalized_words, is_obfuscated = tokenize(texts)
    is_insult = _to_numpy_mask(pc.is_in(normalized_words, pa.array(INSULTS)))
    weights = lexicon.weigh(normalized_words)
    is_second_person = _to_numpy_mask(
        pc.is_in(normalized_words, pa.array(SECOND_PERSON_PRONOUNS))
    )
    is_all_caps = _to_numpy_mask(pc.utf8_is_upper(vocabulary)) & (
        pc.utf8_length(vocabulary).to_numpy() > 2
    )

    def sum_by_text(
        row_indices: np.ndarray, token_weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, token_weights, minlength=len(texts))

    def density(vocab_mask: np.ndarray) -> np.ndarray:
        return sum_by_text(rows[vocab_mask[codes]]) / word_counts

    word_counts = np.maximum(sum_by_text(rows), 1)
    hit_positions = np.flatnonzero(((weights > 0) | is_insult)[codes])
    hit_rows = rows[hit_positions]
    hit_codes = codes[hit_positions]
    max_weights = np.zeros(len(texts))
    np.maximum.at(max_weights, hit_rows, weights[hit_codes])
    proximity = _pronoun_proximity(
        hit_positions, np.flatnonzero(is_second_person[codes]), rows
    )
    capital_rate, punctuation_rate, exclamation_rate = _char_class_ratios(
        texts, string.ascii_uppercase, string.punctuation, "!?"
    )
    feature_values = {
        "log_words": np.log(word_counts),
        "insult_density": density(is_insult),
        "sure_density": density(weights >= _HIGH_CONFIDENCE_WEIGHT),
        "sure_hits": sum_by_text(
            hit_rows, weights[hit_codes] >= _HIGH_CONFIDENCE_WEIGHT
        ),
        "lexicon_density": sum_by_text(hit_rows) / word_counts,
        "lexicon_hits": sum_by_text(hit_rows),
        "weighted_density": sum_by_text(hit_rows, weights[hit_codes] ** 2)
        / word_counts,
        "strongest_term": max_weights,
        "second_person_density": density(is_second_person),
        "second_person_proximity": sum_by_text(hit_rows, proximity)
        / np.sqrt(word_counts),
        "capital_rate": capital_rate,
        "shouted_word_rate": density(is_all_caps),
        "punctuation_rate": punctuation_rate,
        "exclamation_rate": exclamation_rate,
        "obfuscation_rate": density(is_obfuscated),
        "obfuscated_hit_rate": sum_by_text(hit_rows, is_obfuscated[hit_codes])
        / word_counts,
    }
    return np.column_stack([feature_values[name] for name in FEATURE_NAMES])


def _pronoun_proximity(
    hit_positions: np.ndarray, pronoun_positions: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return each hit's inverse word distance to its text's nearest pronoun, or 0 if out of range."""
    # Add a gap between texts so the proximity window never crosses a text boundary.
    hit_positions, pronoun_positions = (
        positions + rows[positions] * _PROXIMITY_WINDOW_WORDS
        for positions in (hit_positions, pronoun_positions)
    )
    padded_positions = np.concatenate([[-np.inf], pronoun_positions, [np.inf]])
    next_indices = np.searchsorted(padded_positions, hit_positions)
    distances = np.maximum(
        np.minimum(
            padded_positions[next_indices] - hit_positions,
            hit_positions - padded_positions[next_indices - 1],
        ),
        1,
    )
    return np.where(distances <= _PROXIMITY_WINDOW_WORDS, 1 / distances, 0)


def _char_class_ratios(texts: pa.Array, *char_classes: str) -> Iterator[np.ndarray]:
    """For each ASCII character class, yield the fraction of each text's bytes in that class."""
    offsets, content = _get_offsets_and_bytes(texts)
    for chars in char_classes:
        byte_mask = content.translate(
            bytes(byte in chars.encode() for byte in range(256))
        )
        positions = np.flatnonzero(np.frombuffer(byte_mask, bool))
        yield np.diff(np.searchsorted(positions, offsets)) / np.maximum(
            np.diff(offsets), 1
        )


def _get_offsets_and_bytes(texts: pa.Array) -> tuple[np.ndarray, bytes]:
    """Return the texts' byte offsets, including the final end offset, and concatenated bytes."""
    encoded_texts = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    return np.cumsum([0, *map(len, encoded_texts)]), b"".join(encoded_texts)


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
