"""Column expressions and join helpers shared by the corpus operators."""

import json
from collections.abc import Iterable, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    from_json,
    inline,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_extract_all,
    translate,
    unhex,
    when,
    xxhash64,
)

from tallymill.functions.quoting import identifier
from tallymill.operators.joins import (
    get_broadcast_threshold,
    estimate_memory_bytes,
    salted_join,
)
from tallymill.workspace import materialize

# Memory budget for a broadcast that avoids shuffling full document texts.
BROADCAST_BYTES = 64 << 20

_ALPHANUMERIC_WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"


def column(name: str) -> Column:
    """Return the column ``name``, quoted so that special characters are treated literally."""
    return col(identifier(name))


def alphanumeric_words(text: Column) -> Column:
    """Tokenize text into runs of ASCII letters, digits and non-ASCII characters.

    Only A to Z are lowercased. Null text produces an empty array.
    """
    text = coalesce(text, lit(""))
    lowercased = when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    return regexp_extract_all(lowercased, lit(_ALPHANUMERIC_WORD_PATTERN), 0)


def fingerprint(*values: Column) -> Column:
    """Return a 16-byte hash of the values, treating null as a distinct value."""
    hash_inputs = [expr for value in values for expr in (value.isNull(), value)]
    hex_hashes = [
        lpad(F.hex(xxhash64(lit(seed), *hash_inputs)), 16, "0") for seed in (1, 2)
    ]
    return unhex(concat(*hex_hashes))


def constant_table(
    spark: SparkSession, schema: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Embed a small table in the query plan, so that reading it starts no Python worker."""
    parsed = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast size limit in bytes; negative if the session disables broadcasts."""
    limit = get_broadcast_threshold(spark)
    return limit if limit < 0 else max(limit, BROADCAST_BYTES)


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` with ``lookup``, which must have one row per join key.

    The lookup is materialized once and broadcast if its estimated size is within the limit;
    otherwise the skewed keys of ``df`` are salted.
    """
    lookup_df = materialize(lookup, "lookup")
    if _fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def filter_by_id(
    df: DataFrame, id_col: str, ids: DataFrame, *, keep: bool
) -> DataFrame:
    """Keep or drop the rows whose id is in the single-column table ``ids``. Nulls never match."""
    ids_df = materialize(ids.toDF("listed"), "ids")
    right_df = broadcast(ids_df) if _fits_broadcast(ids_df) else ids_df
    join_condition = df[identifier(id_col)] == right_df["listed"]
    return df.join(right_df, join_condition, "left_semi" if keep else "left_anti")


def _fits_broadcast(materialized_df: DataFrame) -> bool:
    return estimate_memory_bytes(materialized_df) <= broadcast_bytes(
        materialized_df.sparkSession
    )
