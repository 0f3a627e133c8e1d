"""Cluster spellings into connected components linked by single edits."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    monotonically_increasing_id,
    struct,
    when,
)

from tallymill.operators.components import connected_components
from tallymill.operators.joins import lookup_join
from tallymill.operators.rows import spread
from tallymill.workspace import materialize, temporary_tables


def group_spellings(spellings: DataFrame) -> DataFrame:
    """Add ``canonical_name`` and ``group_size`` to distinct ``(spelling, row_count)`` rows.

    Two spellings share an edge if their Damerau-Levenshtein distance is 1: one insertion,
    deletion, substitution or adjacent transposition. Each group is a connected component. Its
    canonical name is its most frequent spelling, with ties going to the first in code point order.
    """
    with temporary_tables() as persist_result:
        # The generated ids are nondeterministic, but stable once materialized.
        nodes = materialize(
            spellings.withColumn("node", monotonically_increasing_id()), "nodes"
        )
        members = nodes.join(
            connected_components(_build_typo_edges(nodes)), "node", "left"
        ).select(
            "spelling", "row_count", coalesce("component", "node").alias("component")
        )
        members = persist_result(members, "members")
    groups = members.groupBy("component").agg(
        expr("min(struct(-row_count, spelling)).spelling AS canonical_name"),
        count("*").alias("group_size"),
    )
    return lookup_join(members, groups, ["component"]).drop("component")


def _build_typo_edges(nodes: DataFrame) -> DataFrame:
    """Build a sparse edge list that connects each group, with at most three edges per character.

    Spellings one edit apart share a deletion variant (``stem``): a spelling with at most one
    character deleted. Blocking on it avoids comparing all pairs. Within a block, every spelling
    links to the one that equals the variant, deletions at the same position indicate a
    substitution, and deletions of the same character at adjacent positions indicate a
    transposition. Block size is bounded by the alphabet size and the variant's length.
    """
    variant_sql = "concat(left(spelling, place - 1), substring(spelling, place + 1))"
    # Hash each variant to 128 bits so shuffle size is not quadratic in the string length.
    variants = (
        spread(nodes.select("node", "spelling"), "node")
        .selectExpr("*", "explode(sequence(0, length(spelling))) AS place")
        .selectExpr("*", f"{variant_sql} AS stem")
        .selectExpr(
            "node",
            "place",
            "if(place = 0, -1, ascii(substring(spelling, place, 1))) AS lost",
            "xxhash64(stem) AS high",
            "xxhash64(1, stem) AS low",
        )
    )

    def variant_window(*extra_keys: str) -> WindowSpec:
        return Window.partitionBy("high", "low", *extra_keys)

    shared_variants = variants.withColumn(
        "sharers", count("*").over(variant_window())
    ).filter("sharers > 1")
    previous = lag(struct("place", "node")).over(
        variant_window("lost").orderBy("place")
    )
    neighbors = shared_variants.select(
        "node",
        F.max(expr("if(place = 0, node, NULL)"))
        .over(variant_window())
        .alias("shortened"),
        F.min("node").over(variant_window("place")).alias("replaced"),
        when(previous["place"] == col("place") - 1, previous["node"]).alias("swapped"),
    )
    return neighbors.selectExpr(
        "node", "explode(array(shortened, replaced, swapped)) AS other"
    )
