"""Deduplicate cumulative chat logs and render the remaining conversations for training.

A service that logs the full conversation on every request stores each prefix again. A rolling hash
over the turns identifies every prefix of every conversation. A conversation whose full hash matches
a proper prefix of another is an earlier snapshot, and is removed with an anti-join.

Only built-in Spark functions are used. Hashing operates on digests, so the text is shuffled only
once, for rendering. No step needs a whole conversation in one task.

Both public functions order turns by turn number, with nulls last and ties broken deterministically.
Exact duplicate rows count once, and rows with a null conversation ID are dropped. A null role
defaults to ``unknown`` and null text to an empty string. Other columns are ignored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    length,
    lit,
    replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallymill.llm.frames import join_lookup, column, fingerprint
from tallymill.operators.running import with_running_aggregates
from tallymill.workspace import materialize, materialized, temporary_tables

_TURN_ORDER = ["unnumbered", "turn", "digest"]
_HASH_COLUMNS = ("hash_a", "hash_b")
_PREFIX_KEY = ["length", *_HASH_COLUMNS]


@dataclass(frozen=True)
class ChatColumns:
    """Column names of the input DataFrame of turns."""

    conversation: str = "conv_id"
    turn: str = "turn"
    role: str = "role"
    text: str = "text"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, newline, text, ``closing``, newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"
    turns_per_part: int = 1024


def find_maximal_conversations(
    turns: DataFrame, columns: ChatColumns = ChatColumns()
) -> DataFrame:
    """Return ``(conv_id, n_turns, copies)`` for conversations that are not prefixes of longer ones.

    Only roles and texts are compared. Among duplicate conversations, the smallest ID is kept.
    """
    return _drop_prefix_conversations(_number(_normalize_turns(turns, columns)))


def render_maximal_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    columns: ChatColumns = ChatColumns(),
) -> DataFrame:
    """Render each conversation selected by :func:`find_maximal_conversations` as text.

    Each conversation produces one row with ``part`` 0, unless it exceeds ``turns_per_part`` turns;
    it is then split into parts that concatenate to the full text. ``loss_spans`` holds the
    zero-based, end-exclusive character offsets within a part of each ``trained_role`` turn's text
    and closing marker. Markers inside a role or text are escaped with a space to prevent turn
    injection.
    """
    normalized = _normalize_turns(turns, columns)
    part_size = template.turns_per_part
    with temporary_tables() as persist:
        numbered = _number(normalized)
        maximal = persist(_drop_prefix_conversations(numbered), "maximal")
        overflow_turns = persist(
            numbered.filter(col("place") >= part_size), "late-turns"
        )
    part_lookup = overflow_turns.selectExpr(
        "conv_id", *_TURN_ORDER, f"place DIV {part_size} AS part"
    )
    parts = (
        join_lookup(normalized, part_lookup, ["conv_id", *_TURN_ORDER], "left")
        .fillna({"part": 0})
        .groupBy("conv_id", "part")
        .agg(collect_set(struct("unnumbered", "turn", "role", "text")).alias("turns"))
    )
    maximal_parts = maximal.selectExpr(
        "*", f"explode(sequence(0, (n_turns - 1) DIV {part_size})) AS part"
    )
    rendered = transform(
        _sort_turns(col("turns")), lambda turn: _render_turn(turn, template)
    )
    return (
        parts.join(maximal_parts, ["conv_id", "part"])
        .withColumn("turns", rendered)
        .select(
            "conv_id",
            "part",
            "n_turns",
            "copies",
            expr(
                "array_join(transform(turns, t -> t.head || t.body || '\\n'), '') AS text"
            ),
            _loss_spans(col("turns")).alias("loss_spans"),
        )
    )


def _normalize_turns(turns: DataFrame, columns: ChatColumns) -> DataFrame:
    role = coalesce(column(columns.role), lit("unknown"))
    text = coalesce(column(columns.text), lit(""))
    return turns.select(
        column(columns.conversation).alias("conv_id"),
        column(columns.turn).isNull().alias("unnumbered"),
        coalesce(column(columns.turn), lit(0)).alias("turn"),
        fingerprint(role, text).alias("digest"),
        role.alias("role"),
        text.alias("text"),
    ).filter("conv_id IS NOT NULL")


def _number(normalized: DataFrame) -> DataFrame:
    """Deduplicate turns, drop their text, and add ``place`` (zero-based index) and ``n_turns``."""
    with materialized(
        normalized.select("conv_id", *_TURN_ORDER).distinct(), "turns"
    ) as distinct:
        numbered = with_running_aggregates(
            distinct,
            ["conv_id"],
            _TURN_ORDER,
            sums_before={"place": lit(1)},
            totals={"n_turns": lit(1)},
        )
        return materialize(numbered, "numbered")


def _drop_prefix_conversations(numbered: DataFrame) -> DataFrame:
    # Each prefix has two independent hashes, each a sum of turn hashes salted with their position.
    turn_hashes = {
        name: xxhash64(lit(name), "place", "digest").cast("decimal(20, 0)")
        for name in _HASH_COLUMNS
    }
    prefixes = materialize(
        with_running_aggregates(
            numbered, ["conv_id"], ["place"], sums_before=turn_hashes
        ).select(
            "conv_id",
            "n_turns",
            (col("place") + 1).alias("length"),
            *(
                (col(name) + turn_hash).alias(name)
                for name, turn_hash in turn_hashes.items()
            ),
        ),
        "prefixes",
    )
    proper_prefixes = (
        prefixes.filter("length < n_turns").select(*_PREFIX_KEY).distinct()
    )
    return (
        prefixes.filter("length = n_turns")
        .groupBy(*_PREFIX_KEY)
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("copies"))
        .join(proper_prefixes, _PREFIX_KEY, "left_anti")
        .selectExpr("conv_id", "length AS n_turns", "copies")
    )


def _sort_turns(turns: Column) -> Column:
    """Sort collected turns in :func:`_number` order.

    Digests are recomputed because that is cheaper than shuffling them.
    """

    def add_sort_key(turn: Column) -> Column:
        role = turn["role"].alias("role")
        text = turn["text"].alias("text")
        digest = fingerprint(turn["role"], turn["text"])
        return struct(turn["unnumbered"], turn["turn"], digest, role, text)

    return sort_array(transform(turns, add_sort_key))


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    def escape_markers(value: Column) -> Column:
        for marker in filter(None, (template.opening, template.closing)):
            value = replace(value, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return value

    return struct(
        concat(lit(template.opening), escape_markers(turn["role"]), lit("\n")).alias(
            "head"
        ),
        concat(escape_markers(turn["text"]), lit(template.closing)).alias("body"),
        (turn["role"] == template.trained_role).alias("trained"),
    )


def _loss_spans(turns: Column) -> Column:
    def merge_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["head"])
        end = start + length(turn["body"])
        appended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["trained"], appended).otherwise(acc["spans"])
        return struct((end + 1).alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial = struct(lit(0).alias("length"), empty_spans.alias("spans"))
    return aggregate(turns, initial, merge_turn, lambda acc: acc["spans"])
