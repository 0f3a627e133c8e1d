"""Plans that run each corpus operator with standard settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, xxhash64

from tallymill.llm import sharding, warc
from tallymill.llm.chat import render_maximal_conversations
from tallymill.llm.decontamination import find_contamination
from tallymill.llm.embedding_dedup import find_embedding_near_duplicates
from tallymill.llm.jaccard_join import jaccard_join
from tallymill.llm.language_id import fit_language_model
from tallymill.llm.license_templates import BASE_TEMPLATES
from tallymill.llm.licenses import scan_licenses
from tallymill.llm.mixing import cyclic_weights, plan_mix
from tallymill.llm.toxicity import ToxicityModel, fit_toxicity
from tallymill.sources.filesystem import HadoopPath
from tallymill.sources.parquet import read_table, table_path
from tallymill.workspace import materialize, create_temp_dir

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 8

# Below this many bytes per core, a table has too few row groups to keep all cores busy.
_BYTES_PER_CORE = 4 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning across all cores if it is a single small file."""
    documents = read_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    path = HadoopPath(spark, table_path(data_dir, "documents"))
    if path.is_file() and path.size() < cores * _BYTES_PER_CORE:
        return documents.repartition(cores, "doc_id")
    return documents


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at a Jaccard similarity threshold of 0.8 over five-word shingles."""
    return jaccard_join(read_documents(spark, data_dir), count_links=False).drop(
        "n_rows"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive and read back each page's record metadata."""
    warc_dir = str(create_temp_dir(spark, "warc"))
    warc.write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    records = materialize(warc.read_warc(spark, warc_dir, payloads=False), "records")
    return warc.resolve_revisits(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count, group and keep flag at a cosine threshold of 0.9."""
    return find_embedding_near_duplicates(read_table(spark, data_dir, "embeddings"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences, with the count and positions of base template matches."""

    def build_labels_expr(notices_col: str) -> str:
        return f"array_join(sort_array(array_distinct({notices_col}.label)), ',')"

    return (
        scan_licenses(read_documents(spark, data_dir))
        .selectExpr(
            "*", f"filter(notices, n -> n.template < {len(BASE_TEMPLATES)}) AS base"
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "bigint(array_min(base.start)) AS first_word",
            "bigint(array_max(base.start)) AS last_word",
            f"{build_labels_expr('base')} AS base_labels",
            f"{build_labels_expr('notices')} AS labels",
            "coalesce(array_max(notices.score), 0D) AS score",
        )
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark 10-grams, and which items match."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with source weights cycling through 5, 2, 1."""
    weights = cyclic_weights(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return (
        plan_mix(read_documents(spark, data_dir), weights)
        .selectExpr("*", "explode(sequence(1, n_rows))")
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
        )
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labels outside the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_toxicity_holdout())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 20% of the labels."""
    score = train_toxicity_model(spark, data_dir).score(col("text"))
    return (
        read_documents(spark, data_dir)
        .select(
            "doc_id", _is_toxicity_holdout().alias("held_out"), score.alias("score")
        )
        .selectExpr("*", "int(score >= 0.5) AS predicted")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, holding out 25% of the documents."""
    documents = read_documents(spark, data_dir)
    held_out = _is_in_fold(4, 2)
    prediction = fit_language_model(documents.filter(~held_out)).identify(col("text"))
    return documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).selectExpr("doc_id", "held_out", "found.lang AS lang_pred", "found.score")


def shard_documents(
    documents: DataFrame, text_col: str = "text", size_col: str | None = None
) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and ``position`` using a newly persisted slot map."""
    spark = documents.sparkSession
    store = sharding.SlotMapStore(spark, str(create_temp_dir(spark, "slot-maps")))
    slot_map = sharding.rebalance(
        documents, store, SHARDS, text_col=text_col, size_col=size_col
    )
    sharded = sharding.assign_shards(documents, slot_map, text_col=text_col)
    return sharding.assign_shard_positions(sharded, slot_map, text_col=text_col)


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to positions in eight size-balanced shards; null text counts as 0 bytes."""
    digests = read_table(spark, data_dir, "documents").select(
        "doc_id",
        xxhash64("text").alias("digest"),
        sharding.record_bytes(col("text")).alias("size"),
        expr("crc32(binary(coalesce(text, ''))) AS text_crc32"),
    )
    return shard_documents(
        materialize(digests, "digests"), "digest", "size"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML with training spans, dropping prefixes of longer ones."""
    return render_maximal_conversations(read_table(spark, data_dir, "conversations"))


def _is_toxicity_holdout() -> Column:
    return _is_in_fold(5, 0)


def _is_in_fold(n_folds: int, fold: int) -> Column:
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)
