"""Train a product classifier on hand-labelled spellings to catch what the keyword rules miss."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    concat,
    count,
    get,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
)

from tallymill.functions.text import clean_text
from tallymill.operators.sales_cleaning import DEFAULT_RULES, CleaningRules
from tallymill.operators.standardize import standardize_product
from tallymill.operators.vocabulary import count_spellings
from tallymill.workspace import materialize

NO_PRODUCT = "Other"

_NGRAM_SIZES = (2, 3, 4)
_NUM_FEATURES = 2**15


@dataclass(frozen=True)
class SpellingPredictions:
    """Model and rule-based product predictions for each spelling, with their accuracies.

    Accuracy is measured on the held-out labels, and is None if there are none.
    """

    rows: DataFrame
    model_accuracy: float | None
    rule_accuracy: float | None


def learn_product_spellings(
    labels: DataFrame, raw_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> SpellingPredictions:
    """Fit naive Bayes on character n-grams and classify every spelling in either input.

    ``labels`` has the columns ``product``, ``true_product`` and ``held_out``. Held-out labels are
    used for evaluation only.
    """
    label_counts = (
        labels.select(
            lower(clean_text("product")).alias("spelling"), "true_product", "held_out"
        )
        .dropna(subset=["spelling"])
        .groupBy("spelling", "true_product", "held_out")
        .agg(count("*").alias("votes"))
    )
    label_counts = materialize(label_counts, "labels")
    classify = _fit(label_counts.filter("NOT held_out AND true_product IS NOT NULL"))

    def with_predictions(spellings: DataFrame) -> DataFrame:
        rule_predictions = standardize_product(
            spellings.withColumn("rule_product", col("spelling")),
            "rule_product",
            rules.products,
            rules.similarity_cutoff,
        )
        return classify(
            rule_predictions.drop("matched_by").fillna({"rule_product": NO_PRODUCT})
        )

    accuracies = with_predictions(
        label_counts.filter("held_out AND true_product IS NOT NULL")
    ).selectExpr(
        *(
            f"sum(if({prediction_col} = true_product, votes, 0)) / sum(votes)"
            for prediction_col in ("predicted_product", "rule_product")
        )
    )
    spellings = (
        count_spellings(raw_df, "product")
        .union(label_counts.select("spelling", lit(0)))
        .groupBy("spelling")
        .agg(F.sum("row_count").alias("row_count"))
    )
    return SpellingPredictions(with_predictions(spellings), *accuracies.first())


def _fit(train_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Train the classifier and return a function that adds ``predicted_product`` to spellings."""
    products = train_df.agg(sort_array(collect_set("true_product"))).first()[0]
    if not products:
        return lambda df: df.withColumn("predicted_product", lit(None).cast("string"))

    label = array_position(lit(products), col("true_product")) - 1
    estimator = NaiveBayes(
        smoothing=0.1, weightCol="votes", probabilityCol="", rawPredictionCol=""
    )
    model = estimator.fit(_with_features(train_df).withColumn("label", label))
    prediction = get(lit(products), col("prediction").cast("int")).alias(
        "predicted_product"
    )
    return lambda df: model.transform(_with_features(df)).select(
        *df.columns, prediction
    )


def _with_features(spellings: DataFrame) -> DataFrame:
    """Add hashed character n-gram features, padding each spelling with spaces to mark its ends."""
    padded = concat(lit(" "), "spelling", lit(" "))
    ngrams = (
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{size}}}))"), 1)
        for size in _NGRAM_SIZES
    )
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(spellings.withColumn("grams", concat(*ngrams)))
