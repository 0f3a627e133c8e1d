"""Fuzzy matching plans for misspelled product and customer names."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallymill.models import product_spellings
from tallymill.operators.typo_groups import group_spellings
from tallymill.operators.vocabulary import count_spellings, match_vocabulary
from tallymill.sources.parquet import read_table

log = logging.getLogger(__name__)


def match_product_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each product spelling in the feed to the most similar booked product name."""
    return match_vocabulary(
        count_spellings(
            read_table(spark, data_dir, "raw_transactions"), "product_name"
        ),
        count_spellings(read_table(spark, data_dir, "revenue_data"), "product_name"),
    )


def link_customer_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer spelling in the feed to the most frequent one in its typo cluster."""
    raw_df = read_table(spark, data_dir, "raw_transactions")
    deduplicated_df = raw_df.select("row_id", "customer_full_name").distinct()
    return group_spellings(count_spellings(deduplicated_df, "customer_full_name"))


def learn_product_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule-based and model-predicted product for each spelling in the raw sales."""
    predictions = product_spellings.learn_product_spellings(
        read_table(spark, data_dir, "product_labels"),
        read_table(spark, data_dir, "raw_sales"),
    )
    log.info(
        "held-out accuracy: model %s, rules %s",
        predictions.model_accuracy,
        predictions.rule_accuracy,
    )
    return predictions.rows
