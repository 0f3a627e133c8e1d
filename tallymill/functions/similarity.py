"""Ratcliff/Obershelp similarity to a handful of short names, as a JVM expression.

The ratio is twice the matched characters over the sum of both lengths. Matched are the longest
common substring and, in the same way, whatever lies to its left and to its right. That recursion
equals a single pass over the name's substrings, longest and earliest first, which takes each one
that still fits between those already taken. So it can be a fold, and cleaning needs no Python.

For hundreds of names, or long ones, use :mod:`tallymill.operators.vocabulary`.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tallymill.functions.quoting import identifier, literal

# The lowest ratio that still counts as a match.
SIMILARITY_CUTOFF = 0.75

_SUBSTRINGS_TYPE = "array<struct<letters: string, start: int, size: int>>"


def fuzzy_match_name(
    column: str, names: Sequence[str], cutoff: float = SIMILARITY_CUTOFF
) -> Column:
    """The best match for a lower-case text as ``struct(similarity, letters, name)``, or null.

    Names are compared in lower case (``letters``). A tie goes to the alphabetically last.
    """
    text = identifier(column)
    candidates = ", ".join(_candidate_sql(text, name, cutoff) for name in names)
    matched = _matched_characters_sql(text, "known.pieces")
    scored = f"""transform(array_compact(array({candidates})), known -> named_struct(
        'similarity', 2D * {matched} / (length(known.letters) + length({text})),
        'letters', known.letters,
        'name', known.name))"""
    best = f"array_max(filter({scored}, scored -> scored.similarity >= {cutoff}D))"
    longest = max(len(name.lower()) for name in names)
    return expr(
        f"if(2D * {longest} / ({longest} + length({text})) >= {cutoff}D, {best}, NULL)"
    )


def _candidate_sql(text: str, name: str, cutoff: float) -> str:
    """The name with its pieces, or null if too few of its letters occur in the text at all."""
    letters = name.lower()
    present = " + ".join(
        f"int(contains({text}, {literal(letter)}))" for letter in letters
    )
    return f"""if(2D * ({present}) / ({len(letters)} + length({text})) >= {cutoff}D,
        ({literal(name)} AS name, {literal(letters)} AS letters, {_substrings_sql(letters)} AS pieces),
        NULL)"""


def _substrings_sql(name: str) -> str:
    """Every substring of ``name`` with its place, longest first and then from left to right."""
    pieces = [
        {"letters": name[start : start + size], "start": start, "size": size}
        for size in range(len(name), 0, -1)
        for start in range(len(name) - size + 1)
    ]
    return f"from_json({literal(json.dumps(pieces))}, '{_SUBSTRINGS_TYPE}')"


def _matched_characters_sql(text: str, pieces: str) -> str:
    """Fold the pieces into blocks, each at ``start`` in the name and at ``found`` in the text."""
    after_left_blocks = """aggregate(taken, 1,
        (edge, old) -> if(old.start < piece.start, greatest(edge, old.found + old.size), edge))"""
    block = f"""named_struct('start', piece.start, 'size', piece.size,
        'found', locate(piece.letters, {text}, {after_left_blocks}))"""
    fits = """new.found > 0 AND forall(taken, old -> old.start + old.size <= new.start
        OR (old.start >= new.start + new.size AND old.found >= new.found + new.size))"""
    return f"""aggregate(
        filter({pieces}, piece -> contains({text}, piece.letters)),
        cast(array() AS array<struct<start: int, size: int, found: int>>),
        (taken, piece) -> concat(taken, filter(array({block}), new -> {fits})),
        taken -> aggregate(taken, 0, (matched, old) -> matched + old.size))"""
