"""Detect licence notices using a positional inverted index of their rarest words.

For each template, the index stores the words with the highest inverse document frequency in the
corpus, along with their offsets. A document word at position p, indexed at offset o, votes for the
template starting at p - o. Votes are grouped by start position, which is accepted if every key
phrase appears at its expected offset. The rarest word of each key phrase is always indexed, so no
notice containing all its key phrases is missed.

Uses only built-in Spark functions. The corpus is scanned twice, and only votes are shuffled.
"""

import math
import re
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallymill.functions.quoting import literal_list
from tallymill.llm.frames import alphanumeric_words, column, constant_table
from tallymill.llm.license_templates import TEMPLATES, LicenseTemplate

_POSTING_SCHEMA = (
    "word string, template int, label string, offset int, weight double, "
    "phrases int, phrase string, phrase_offset int, phrase_words int"
)
_DOCUMENT_KEY = ("doc_id", "text_hash", "n_words")


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    max_rare_words: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words`` and ``notices`` in text order.

    Each notice has ``start`` and exclusive ``end`` (the zero-based word span of its key phrases),
    its ``template`` index, that template's ``label``, and a ``score``: the weighted fraction of the
    template's indexed words found at their expected positions. The rarer half of each template's
    words is indexed, up to ``max_rare_words``.

    Null or empty texts have no words or notices, and long texts are never truncated. Rows are
    deduplicated by id and text; a null id is treated like any other id. Other columns are ignored,
    and empty input produces empty output.
    """
    corpus = documents.select(
        column(id_col).alias("doc_id"),
        xxhash64(column(text_col)).alias("text_hash"),
        alphanumeric_words(column(text_col)).alias("words"),
    )
    idf = _compute_idf(
        corpus, {w for template in templates for w in _words(template.text)}
    )
    postings = [
        {"template": template_id, "label": template.label, **posting}
        for template_id, template in enumerate(templates)
        for posting in _build_postings(template, idf, max_rare_words)
    ]
    index = constant_table(documents.sparkSession, _POSTING_SCHEMA, postings)

    template_start = col("place") - col("offset")
    start = template_start + col("phrase_offset")
    actual_phrase = array_join(F.slice("words", start + 1, col("phrase_words")), " ")
    verified_start = when(start >= 0, when(actual_phrase == col("phrase"), start))
    # Also keep each document's first position so documents without votes appear in the result.
    votes = (
        corpus.select("*", posexplode_outer("words").alias("place", "word"))
        .join(broadcast(index), "word", "left")
        .filter("template IS NOT NULL OR coalesce(place, 0) = 0")
        .withColumns(
            {"n_words": size("words").cast("bigint"), "origin": template_start}
        )
        .withColumn("start", verified_start)
        .drop("words", "word", "place", "phrase", "phrase_offset")
        .distinct()
    )
    alignments = votes.groupBy(
        *_DOCUMENT_KEY, "template", "label", "phrases", "origin"
    ).agg(
        count("start").alias("verified"),
        F.min("start").alias("start"),
        F.max(col("start") + col("phrase_words")).alias("end"),
        F.round(F.sum("weight"), 6).alias("score"),
    )
    notice = when(
        col("verified") == col("phrases"),
        struct("start", "end", "template", "label", "score"),
    )
    return (
        alignments.groupBy(*_DOCUMENT_KEY)
        .agg(sort_array(collect_list(notice)).alias("notices"))
        .drop("text_hash")
    )


def _words(text: str) -> list[str]:
    """Tokenize template text using the same rules as :func:`alphanumeric_words`."""
    return re.findall("[a-z0-9\x80-\U0010ffff]+", text.encode().lower().decode())


def _compute_idf(corpus: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Compute each vocabulary word's smoothed IDF. An empty-string sentinel counts documents."""
    terms_expr = (
        f"array_intersect(words, array({literal_list(['', *sorted(vocabulary)])}))"
    )
    by_word = corpus.selectExpr(
        f"explode(array_append({terms_expr}, '')) AS word"
    ).groupBy("word")
    doc_freqs = dict(by_word.count().collect())
    n_docs = doc_freqs.get("", 0)
    return {
        word: math.log((n_docs + 2) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


def _build_postings(
    template: LicenseTemplate, idf: Mapping[str, float], max_rare_words: int
) -> Iterator[dict]:
    """Yield a template's postings. Each key phrase is stored on the posting of its rarest word."""
    words, phrases = [], []
    for i, segment in enumerate(re.split("[{}]", template.text)):
        segment_words = _words(segment)
        if i % 2 and segment_words:
            phrases.append(range(len(words), len(words) + len(segment_words)))
        words += segment_words
    if not phrases:
        raise ValueError(f"a template of {template.label} has no key phrase")

    def get_idf(offset: int) -> float:
        return idf[words[offset]]

    anchors = {max(phrase, key=get_idf): phrase for phrase in phrases}
    offsets_by_idf = sorted(range(len(words)), key=get_idf, reverse=True)
    indexed_offsets = sorted(
        {*anchors, *offsets_by_idf[: min(max_rare_words, len(words) // 2)]}
    )
    for offset in indexed_offsets:
        posting = {
            "word": words[offset],
            "offset": offset,
            "weight": get_idf(offset) / sum(map(get_idf, indexed_offsets)),
            "phrases": len(phrases),
        }
        if phrase := anchors.get(offset):
            posting["phrase"] = " ".join(words[phrase.start : phrase.stop])
            posting["phrase_offset"], posting["phrase_words"] = phrase.start, len(
                phrase
            )
        yield posting
