"""Merchant entity resolution: map terminal and processor name variants to a canonical name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    least,
    left,
    lit,
    min_by,
    nullif,
    regexp_replace,
    reverse,
    sequence,
    struct,
    substr,
    transform,
    trim,
    try_divide,
    when,
)

from tallyhouse.functions.money import money_sum
from tallyhouse.functions.text import filled, folded
from tallyhouse.operators.joins import salted_join
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.session import repartition_for_fanout

_PROCESSOR_TAG_PATTERN = r"^\s*[A-Za-z]{2,8} ?\*"
_STORE_NUMBER_PATTERN = r"(?i:#|\bno\.|\bstore\b)\s*\d+\s*$|\s\d{3,}\s*$"

# Maximum ratio of a misspelling's row count to the correct spelling's, per character. The threshold
# scales with length because longer names are less likely to be similar by chance.
SHARE_PER_CHARACTER = 0.002
# Threshold multipliers for extra evidence: the same most frequent category, and mid-word truncation.
SAME_CATEGORY_WEIGHT = 15
BROKEN_WORD_WEIGHT = 4

_KEYS_PER_TASK = 20_000


def merchant_key(name: Column) -> Column:
    """Case-fold a name and strip processor tag, store number, accents, punctuation, extra spaces."""
    stripped = folded(
        regexp_replace(name, f"{_PROCESSOR_TAG_PATTERN}|{_STORE_NUMBER_PATTERN}", "")
    )
    normalized = trim(regexp_replace(stripped, r"[^\p{L}\p{M}\p{N}&]+", " "))
    return coalesce(nullif(normalized, lit("")), name)


def resolve_merchants(fact: DataFrame) -> DataFrame:
    """Map each `merchant_name` to a canonical `merchant`, with match type, row count and USD total.

    Names that share a `merchant_key` are the same merchant ('format'). A key is then merged into a
    more frequent key if it is a truncation of it ('cut_off') or differs by one substitution,
    deletion, insertion or transposition ('typo'). The most common spelling becomes the canonical
    name ('same'). All thresholds are ratios, so matching is independent of table size.
    """
    name_category_totals = materialize(
        fact.filter(filled("merchant_name"))
        .groupBy("merchant_name", "category_code")
        .agg(count("*").alias("txns"), money_sum().alias("amount_usd"))
        .withColumn("key", merchant_key(col("merchant_name")))
    )
    txns = F.sum("txns").alias("txns")
    total_usd = money_sum().alias("total_amount_usd")
    spellings = name_category_totals.groupBy("merchant_name", "key").agg(
        txns, total_usd
    )
    top_category = F.max(struct("txns", "category_code"))["category_code"].alias(
        "category"
    )
    categories = (
        name_category_totals.groupBy("key", "category_code")
        .agg(txns)
        .groupBy("key")
        .agg(top_category)
    )
    keys = materialize(_summarize_keys(spellings).join(categories, "key"))
    merchants = keys.join(_find_typo_corrections(keys), "key", "left").select(
        "key", coalesce("best.usual_name", "usual_name").alias("merchant"), "slip"
    )
    default_match_type = when(
        col("merchant_name") == col("merchant"), "same"
    ).otherwise("format")
    matched_by = coalesce("slip", default_match_type).alias("matched_by")
    return salted_join(spellings, merchants, ["key"], "merchant_name").select(
        "merchant_name", "merchant", matched_by, "txns", "total_amount_usd"
    )


def _summarize_keys(spellings: DataFrame) -> DataFrame:
    """Return each key's count of rows without a processor tag, and its display name."""
    name = col("merchant_name")
    has_processor_tag = name.rlike(_PROCESSOR_TAG_PATTERN)
    has_store_number = name.rlike(_STORE_NUMBER_PATTERN)
    is_single_case = ~(name.rlike(r"\p{Lu}") & name.rlike(r"\p{Ll}"))
    sort_key = struct(
        has_processor_tag,
        has_store_number,
        -col("txns"),
        is_single_case,
        F.length(name),
        name,
    )
    return spellings.groupBy("key").agg(
        F.sum(when(has_processor_tag, 0).otherwise(col("txns"))).alias("direct_txns"),
        min_by(name, sort_key).alias("usual_name"),
    )


def _find_typo_corrections(keys: DataFrame) -> DataFrame:
    """Return misspelled or truncated keys with their `best` match and error type (`slip`).

    Keys are joined on wildcard patterns, keeping only the best key per pattern to avoid pairwise
    comparison. A key that needs correcting is never used as a correction target.
    """
    keys = repartition_for_fanout(keys, "key", _KEYS_PER_TASK)
    key_txns = col("direct_txns")
    best_txns = col("best.direct_txns")
    length = F.length("key")
    best_per_pattern = (
        keys.withColumn("pattern", explode(_index_patterns(col("key"))))
        .groupBy("pattern")
        .agg(
            F.max(struct("direct_txns", "key", "usual_name", "category")).alias("best")
        )
    )
    is_truncated = col("pattern").endswith("*")
    ends_mid_word = is_truncated & (substr("best.key", length + 1, lit(1)) != " ")
    max_ratio = (
        SHARE_PER_CHARACTER
        * length
        * when(ends_mid_word, BROKEN_WORD_WEIGHT).otherwise(1)
    )
    max_ratio *= when(
        col("category") == col("best.category"), SAME_CATEGORY_WEIGHT
    ).otherwise(1)
    # Force a sort-merge join: Spark underestimates the size after `explode` and might broadcast.
    candidates = materialize(
        keys.withColumn("pattern", explode(_lookup_patterns(col("key"))))
        .join(best_per_pattern.hint("merge"), "pattern")
        .filter(try_divide(key_txns, best_txns) < least(max_ratio, lit(1)))
        .select(
            "key", "best", when(is_truncated, "cut_off").otherwise("typo").alias("slip")
        )
    )
    misspelled_keys = candidates.select(col("key").alias("slip_key"))
    return (
        candidates.join(
            misspelled_keys, col("best.key") == col("slip_key"), "left_anti"
        )
        .groupBy("key")
        .agg(F.max(struct("best", "slip")).alias("choice"))
        .select("key", "choice.*")
    )


def _index_patterns(key: Column) -> Column:
    """Build index patterns: the key, each single-character '?' variant, and each prefix plus '*'."""
    prefixes = transform(
        sequence(lit(1), F.length(key)),
        lambda length: concat(left(key, length), lit("*")),
    )
    return concat(array(key), _edit_variants(key, 1, lambda _: lit("?")), prefixes)


def _lookup_patterns(key: Column) -> Column:
    """Build patterns that undo a truncation, substitution, deletion, insertion or transposition."""
    return concat(
        array(concat(key, lit("*"))),
        _edit_variants(key, 1, lambda _: lit("?")),
        _edit_variants(key, 0, lambda _: lit("?")),
        _edit_variants(key, 1, lambda _: lit("")),
        _edit_variants(key, 2, reverse),
    )


def _edit_variants(
    text: Column, width: int, edit_fn: Callable[[Column], Column]
) -> Column:
    """Return one variant per `width`-character substring, replaced by `edit_fn(substring)`."""

    def edit_at(pos: Column) -> Column:
        substring = substr(text, pos, lit(width))
        return concat(
            left(text, pos - 1), edit_fn(substring), substr(text, pos + width)
        )

    return transform(sequence(lit(1), F.length(text) - width + 1), edit_at)
