"""Map free-text regions and products to canonical names."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, expr, isnull, lower, when

from tallymill.functions.quoting import identifier, literal, literal_list, literal_map
from tallymill.functions.similarity import SIMILARITY_CUTOFF, fuzzy_match_name
from tallymill.functions.text import strip_whitespace_sql, nullify_null_tokens


@dataclass(frozen=True)
class ProductRule:
    """Spellings that map to ``product``; the rule applies if any of them matches.

    ``words`` match substrings of the lowercased text. ``fragments`` match substrings of its
    compact form, which keeps only a-z and 0-9. ``typos`` must match the compact form exactly.
    """

    product: str
    words: Sequence[str] = ()
    fragments: Sequence[str] = ()
    typos: Sequence[str] = ()


# Canonical sales region names.
REGIONS = ("North", "South", "East", "West")

# Canonical products and their keywords. The first matching rule takes precedence.
PRODUCT_RULES = (
    ProductRule("Oil", words=("palm", "veg"), fragments=("oil", "oyl")),
    ProductRule("Rice", fragments=("rice",), typos=("rce", "rcie")),
    ProductRule("Beans", fragments=("bean",), typos=("bens", "beens")),
    ProductRule("Garri", fragments=("gar",)),
    ProductRule("Yam", fragments=("yam",)),
)


def standardize_region(
    df: DataFrame, column: str = "region", regions: Sequence[str] = REGIONS
) -> DataFrame:
    """Map ``column`` to a canonical region or null, ignoring case and surrounding whitespace."""
    quoted_column = identifier(column)
    region_map = literal_map({region.lower(): region for region in regions})
    lookup_sql = f"{region_map}[lower({strip_whitespace_sql(column)})]"
    return df.withColumn(
        column,
        expr(
            f"if({quoted_column} IN ({literal_list(regions)}), {quoted_column}, {lookup_sql})"
        ),
    )


def standardize_product(
    df: DataFrame,
    column: str = "product",
    rules: Sequence[ProductRule] = PRODUCT_RULES,
    cutoff: float = SIMILARITY_CUTOFF,
) -> DataFrame:
    """Map ``column`` to a product using the first matching rule, falling back to fuzzy matching.

    Adds ``matched_by``, which is ``'rule'`` or ``'fuzzy'``. Both columns are null without a match.
    """
    best_match = fuzzy_match_name("_compact", [rule.product for rule in rules], cutoff)
    matched_by = "CASE WHEN _ruled IS NOT NULL THEN 'rule' WHEN _fuzzy IS NOT NULL THEN 'fuzzy' END"
    return (
        _with_rule_match(df, column, rules)
        .withColumn("_fuzzy", when(isnull("_ruled"), best_match["name"]))
        .withColumns(
            {column: coalesce("_ruled", "_fuzzy"), "matched_by": expr(matched_by)}
        )
        .drop("_compact", "_ruled", "_fuzzy")
    )


def find_unmatched_spellings(
    df: DataFrame,
    column: str = "product",
    rules: Sequence[ProductRule] = PRODUCT_RULES,
    cutoff: float = SIMILARITY_CUTOFF,
) -> DataFrame:
    """Return each compact spelling that matches no rule, with its row count and best fuzzy match.

    Frequent spellings with no fuzzy match are candidates for new rules.
    """
    unmatched_spelling = expr(
        "explode(if(_ruled IS NULL AND _compact != '', array(_compact), NULL))"
    )
    best_match = fuzzy_match_name(
        "compact_text", [rule.product for rule in rules], cutoff
    )
    return (
        _with_rule_match(df, column, rules)
        .select(unmatched_spelling.alias("compact_text"))
        .groupBy("compact_text")
        .agg(count("*").alias("row_count"))
        .withColumn("closest", best_match)
        .selectExpr(
            "compact_text", "row_count", "closest.name AS product", "closest.similarity"
        )
    )


def _with_rule_match(
    df: DataFrame, column: str, rules: Sequence[ProductRule]
) -> DataFrame:
    """Add the compact form as ``_compact`` and the first matching rule's product as ``_ruled``."""
    return (
        df.withColumn("_lowered", lower(nullify_null_tokens(column)))
        .withColumn("_compact", _compact_form(rules))
        .withColumn("_ruled", expr(f"CASE {' '.join(map(_rule_branch, rules))} END"))
        .drop("_lowered")
    )


def _compact_form(rules: Sequence[ProductRule]) -> Column:
    """Remove all characters except a-z and 0-9 from ``_lowered``.

    Most values are plain product names, so a fast path skips the regex for them.
    """
    product_names = (rule.product.lower() for rule in rules)
    fast_path_values = [
        "",
        *(name for name in product_names if name.isascii() and name.isalnum()),
    ]
    return expr(f"""if(_lowered IN ({literal_list(fast_path_values)}),
               _lowered,
               regexp_replace(_lowered, '[^a-z0-9]+', ''))""")


def _rule_branch(rule: ProductRule) -> str:
    conditions = [
        *(f"contains(_lowered, {literal(word)})" for word in rule.words),
        *(f"contains(_compact, {literal(fragment)})" for fragment in rule.fragments),
        *(f"_compact = {literal(typo)}" for typo in rule.typos),
    ]
    return f"WHEN {' OR '.join(conditions) or 'false'} THEN {literal(rule.product)}"
