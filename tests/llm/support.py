"""Synthetic documents and brute-force helpers for the corpus tests."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.frames import frame

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "id",
    "key",
    "row",
    "size",
    "digest",
    "value",
    "words",
    "place",
    "part",
    "count",
    "score",
    "listed",
    "lane",
    "shard",
    "position",
    "copies",
    "payload",
    "_salt",
    "odd.name",
)


def documents(spark: SparkSession, texts) -> DataFrame:
    """Build ``(doc_id, text)`` rows in three partitions, from pairs or texts numbered from 0."""
    rows = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    return frame(spark, "doc_id bigint, text string", rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").encode().lower().decode()


def alphanumeric_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on non-alphanumeric ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def degrees_and_components(node_ids, edges) -> dict[int, tuple[int, int]]:
    """Map each node id to its degree and the smallest id in its connected component."""
    parent = {node: node for node in node_ids}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    degrees = Counter(node for edge in edges for node in edge)
    return {node: (degrees[node], find_root(node)) for node in parent}


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
