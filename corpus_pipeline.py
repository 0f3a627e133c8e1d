"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. Stages preserve all input columns. See each
operator's docstring for how it handles nulls, empty text and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm import plans
from tallymill.llm.decontamination import drop_contaminated
from tallymill.llm.jaccard_join import drop_near_duplicates
from tallymill.llm.mixing import cyclic_weights, mix_documents
from tallymill.llm.toxicity import drop_toxic
from tallymill.sources.parquet import read_table
from tallymill.workspace import release, temporary_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop the documents it flags as toxic."""
    return drop_toxic(docs, plans.train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count."""
    return mix_documents(docs, cyclic_weights(docs, plans.SOURCE_WEIGHTS))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each row's ``virtual_slot``, its ``shard`` and its ``position`` in that shard."""
    return plans.shard_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = plans.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with temporary_tables() as persist:
            previous_docs, docs = docs, persist(stage(spark, docs, sf_dir), name)
        release(previous_docs)
    return docs
