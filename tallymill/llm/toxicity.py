"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

Spark draws a bounded sample of labelled documents, builds a lexicon from its term counts, and
extracts features (:mod:`toxicity_features`). Only the feature matrix is passed to training
(:mod:`boosting`). Both the lexicon and the trees are cross-fitted: each fold's features use a
lexicon built from the other folds, and the calibration is fitted on out-of-fold margins.
Scoring is a single pass with no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, desc, lit, pmod

from tallymill.llm.batches import (
    iter_run_slices,
    slice_batches_by_text_size,
    iter_text_slices,
)
from tallymill.llm.boosting import BoostedTrees, Calibration, fit_calibration, fit_trees
from tallymill.llm.frames import join_lookup, column
from tallymill.llm.shingles import shingle_sets
from tallymill.llm.toxicity_features import (
    FEATURE_NAMES,
    Lexicon,
    features,
    extract_terms,
    tokenize,
)
from tallymill.operators.sampling import sample_exact_n
from tallymill.workspace import materialize, materialized, temporary_tables

# Lexicon terms need a minimum document frequency in toxic texts and a minimum toxic usage ratio.
_MIN_DOC_FREQUENCY = 2
_MIN_TERM_WEIGHT = 0.6

# Smooth each term's non-toxic count with a pseudocount, and cap its frequency per text.
_CLEAN_PSEUDOCOUNT = 3
_MAX_TERM_FREQUENCY = 4

_FAMILY_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. Up to ``max_training_rows`` labelled documents are sampled by id hash."""

    max_training_rows: int = 20_000
    max_terms: int = 20_000
    folds: int = 5
    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.2


class ToxicityModel(NamedTuple):
    """A fitted classifier whose score depends only on the text."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Calibration

    def score(self, text: Column) -> Column:
        """Return the toxicity probability of the untruncated text, treating null as empty."""

        def score_batch(texts: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for row_slice in iter_text_slices(texts):
                margins = self.trees.margins(features(texts[row_slice], self.lexicon))
                scores[row_slice] = self.calibration.probabilities(margins)
            return pa.array(scores)

        return arrow_udf(score_batch, "double")(text)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train on the documents whose id appears in ``labels``. Any nonzero label means toxic.

    Null ids and null labels are ignored, and an id with multiple labels is toxic if any of them is.
    Exact and near duplicates with the same label are approximately deduplicated. All scores are
    near 0 if no example is toxic, and near 1 if every example is. Other columns are ignored.
    """
    texts = documents.select(column(id_col).alias("id"), column(text_col).alias("text"))
    binary_labels = labels.select(
        column(id_col).alias("id"), column(label_col).cast("boolean")
    )
    with temporary_tables():
        sample_df = materialize(
            _sample_training_texts(texts, binary_labels.toDF("id", "toxic"), settings),
            "sample",
        )
        *out_of_fold_lexicons, lexicon = _build_fold_lexicons(sample_df, settings)
        table = sample_df.mapInArrow(
            partial(_build_training_rows, out_of_fold_lexicons),
            "family bigint, toxic boolean, fold int, features array<double>",
        ).toArrow()
    table = table.sort_by([("family", "ascending"), ("toxic", "ascending")])
    feature_matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    targets = table["toxic"].to_numpy().astype(float)
    fold_ids = table["fold"].to_numpy()

    # Monotonic constraints: every feature except length indicates abuse, so a lower value must
    # never increase the score.
    fit = partial(
        fit_trees,
        rising=np.not_equal(FEATURE_NAMES, "log_words"),
        count=settings.trees,
        depth=settings.depth,
        learning_rate=settings.learning_rate,
    )
    margins = np.empty(len(feature_matrix))
    for fold in range(settings.folds):
        is_holdout = fold_ids == fold
        margins[is_holdout] = fit(
            feature_matrix[~is_holdout], targets[~is_holdout]
        ).margins(feature_matrix[is_holdout])
    return ToxicityModel(
        lexicon, fit(feature_matrix, targets), fit_calibration(margins, targets)
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows whose text scores below ``threshold``, preserving all columns."""
    return documents.filter(model.score(column(text_col)) < threshold)


def _sample_training_texts(
    texts: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample labelled texts, keeping one per label and ``family`` (minimum shingle hash).

    Without deduplication, every rare word in a heavily duplicated toxic text would look abusive.
    """
    labelled_ids = labels.dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
    labelled_ids = materialize(
        labelled_ids.join(texts.select("id").distinct(), "id"), "labelled"
    )
    sampled_ids = sample_exact_n(labelled_ids, ["id"], settings.max_training_rows)
    return (
        join_lookup(texts, sampled_ids, ["id"])
        .groupBy("id", "toxic")
        .agg(F.max("text").alias("text"))
        .withColumn("family", arrow_udf(_compute_family_hashes, "bigint")("text"))
        .groupBy("family", "toxic")
        .agg(F.max("text").alias("text"))
        .withColumn("fold", pmod(F.hash("family"), lit(settings.folds)))
        .sortWithinPartitions("fold", "toxic")
    )


def _compute_family_hashes(texts: pa.Array) -> pa.Array:
    shingles_per_text = shingle_sets(texts, _FAMILY_SHINGLE_WORDS)
    return pa.array(
        [
            int(shingles[0]) >> 1 if len(shingles) else 0
            for shingles in shingles_per_text
        ],
        pa.int64(),
    )


def _build_fold_lexicons(
    sample_df: DataFrame, settings: ToxicitySettings
) -> list[Lexicon]:
    """Build one out-of-fold lexicon per fold, followed by a lexicon from all folds."""
    schema = "term string, fold int, texts bigint, uses bigint"
    toxic_terms_df = sample_df.filter("toxic").mapInArrow(
        partial(_count_terms, None), schema
    )
    with materialized(toxic_terms_df, "terms") as toxic_counts_df:
        candidates_df = (
            toxic_counts_df.groupBy("term")
            .agg(F.sum("texts").alias("texts"), F.sum("uses").alias("uses"))
            .filter(col("texts") >= _MIN_DOC_FREQUENCY)
            .orderBy(desc("uses"), "term")
            .limit(settings.max_terms)
            .select("term")
        )
        terms = candidates_df.toArrow()["term"].combine_chunks()
        terms_df = broadcast(
            sample_df.sparkSession.createDataFrame(pa.table({"term": terms}))
        )
        toxic_doc_freqs, toxic_term_freqs = _pivot_counts_by_fold(
            toxic_counts_df.join(terms_df, "term"), terms, settings.folds
        )
    clean_counts_df = sample_df.filter("NOT toxic").mapInArrow(
        partial(_count_terms, terms), schema
    )
    _, clean_term_freqs = _pivot_counts_by_fold(clean_counts_df, terms, settings.folds)

    lexicons = []
    for holdout_fold in range(settings.folds + 1):
        train_mask = np.arange(settings.folds) != holdout_fold
        toxic_totals = toxic_term_freqs[train_mask].sum(axis=0)
        weights = toxic_totals / (
            toxic_totals + clean_term_freqs[train_mask].sum(axis=0) + _CLEAN_PSEUDOCOUNT
        )
        term_mask = (toxic_doc_freqs[train_mask].sum(axis=0) >= _MIN_DOC_FREQUENCY) & (
            weights >= _MIN_TERM_WEIGHT
        )
        lexicons.append(Lexicon(terms.filter(pa.array(term_mask)), weights[term_mask]))
    return lexicons


def _pivot_counts_by_fold(
    counts_df: DataFrame, terms: pa.Array, num_folds: int
) -> np.ndarray:
    """Return the document and term frequencies of ``terms``, each as a fold-by-term matrix."""
    aggregated = counts_df.groupBy("fold", "term").sum("texts", "uses").toArrow()
    indices = (
        aggregated["fold"].to_numpy(),
        pc.index_in(aggregated["term"], terms).to_numpy(),
    )
    totals = np.zeros((2, num_folds, len(terms)))
    totals[0][indices], totals[1][indices] = (
        aggregated["sum(texts)"],
        aggregated["sum(uses)"],
    )
    return totals


def _count_terms(
    wanted: pa.Array | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield document and term frequencies by fold for the ``wanted`` terms, or all if None."""
    for batch in _slice_batches_by_fold(batches):
        words, normalized_words, _ = tokenize(batch["text"])
        for terms in extract_terms(normalized_words):
            vocabulary = terms.drop_null().unique() if wanted is None else wanted
            term_ids = (
                pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()[words.codes]
            )
            term_doc_keys = (term_ids.astype(np.int64) * batch.num_rows + words.rows)[
                term_ids >= 0
            ]
            term_doc_keys, term_freqs = np.unique(term_doc_keys, return_counts=True)
            doc_freqs = np.bincount(term_doc_keys // batch.num_rows)
            term_freqs = np.bincount(
                term_doc_keys // batch.num_rows,
                np.minimum(term_freqs, _MAX_TERM_FREQUENCY),
            )
            observed_ids = np.flatnonzero(doc_freqs)
            yield pa.record_batch(
                {
                    "term": vocabulary.take(observed_ids),
                    "fold": pa.repeat(batch["fold"][0], len(observed_ids)),
                    "texts": doc_freqs[observed_ids],
                    "uses": term_freqs[observed_ids].astype(np.int64),
                }
            )


def _build_training_rows(
    lexicons: list[Lexicon], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches_by_fold(batches):
        feature_matrix = features(batch["text"], lexicons[batch["fold"][0].as_py()])
        label_batch = batch.select(["family", "toxic", "fold"])
        yield label_batch.append_column("features", pa.array(list(feature_matrix)))


def _slice_batches_by_fold(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_text_size(batches):
        for row_slice in iter_run_slices(batch["fold"].to_numpy()):
            yield batch[row_slice]
