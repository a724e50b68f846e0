"""Transaction category prediction, for repairing missing, unknown and incorrect codes.

The model is a table of weighted votes. Each feature votes for the categories it co-occurred with,
weighted by how consistently it did so. The name features are the merchant key, its words and their
prefixes, so an unseen merchant can be classified by a word such as "Dental". Rows with no known
name feature fall back to the payment feature (channel, type and amount bucket). Storing the model
as a table lets it scale to any number of merchants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    floor,
    left,
    lit,
    map_from_arrays,
    split,
    struct,
    transform,
    when,
)

from tallyhouse.functions.money import log_amount
from tallyhouse.functions.text import filled
from tallyhouse.matching.merchants import merchant_key
from tallyhouse.operators.joins import broadcast_if_small, salted_join
from tallyhouse.runtime.scratch import materialize
from tallyhouse.schemas import TableSpec

CATEGORY_VOTES = TableSpec(
    "models",
    "category_votes",
    {"kind": "string", "clue": "string", "category_code": "string", "vote": "double"},
)

# Vote weights for the full name and for a word prefix (stem), relative to 1 for a word.
MERCHANT_WEIGHT = 4.0
STEM_WEIGHT = 0.5
STEM_LENGTH = 3

# Number of occurrences at which a feature gets half of its full weight.
HALF_SUPPORT = 4.0

_FEATURE_KEY = ("kind", "clue")


def train(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the `CATEGORY_VOTES` rows from transactions whose code is in the category dimension."""
    labelled = fact.join(broadcast_if_small(categories), "category_code", "left_semi")
    payment_counts = labelled.groupBy(
        _payment_feature().alias("clue"), "category_code"
    ).agg(lit("payment").alias("kind"), count("*").alias("seen"))
    support = F.sum("seen").over(Window.partitionBy(*_FEATURE_KEY))
    vote = F.pow(col("seen") / support, 2) * support / (support + HALF_SUPPORT)
    feature_counts = _count_name_features(labelled).unionByName(payment_counts)
    return feature_counts.select(*_FEATURE_KEY, "category_code", vote.alias("vote"))


def predict(fact: DataFrame, categories: DataFrame, votes: DataFrame) -> DataFrame:
    """Return each row's `predicted_code`, plus its current code as `known_code` if it is valid."""
    names = fact.filter(filled("merchant_name")).select("merchant_name").distinct()
    features = materialize(
        _explode_name_features(names.withColumn("merchant", _merchant_feature()))
    )
    by_name = _top_category_per_key(
        salted_join(features, votes, _FEATURE_KEY, "merchant_name"), "merchant_name"
    )
    payment_votes = votes.filter(col("kind") == "payment")
    by_payment = _top_category_per_key(payment_votes, "clue").toDF(
        "payment", "payment_winner"
    )
    fallback_code = _top_category_per_key(payment_votes).scalar()

    known_codes = categories.select(col("category_code").alias("known_code"))
    predicted = coalesce("winner", "payment_winner", fallback_code)
    return (
        salted_join(fact, by_name, ["merchant_name"], "txn_id", "left")
        .join(
            broadcast_if_small(by_payment), _payment_feature() == col("payment"), "left"
        )
        .join(
            broadcast_if_small(known_codes),
            col("category_code") == col("known_code"),
            "left",
        )
        .select("txn_id", "known_code", predicted.alias("predicted_code"))
    )


def _count_name_features(labelled: DataFrame) -> DataFrame:
    """Count co-occurrences of each name feature and category, as `seen`.

    Word and stem counts are normalized to sum to 1 per merchant. Otherwise a single large chain
    would dominate a generic word such as "Group".
    """
    row_count = col("rows")
    merchants = (
        labelled.filter(filled("merchant_name"))
        .groupBy("merchant_name", "category_code")
        .count()
        .groupBy(_merchant_feature().alias("merchant"), "category_code")
        .agg(F.sum("count").alias("rows"))
        .withColumn(
            "share", row_count / F.sum(row_count).over(Window.partitionBy("merchant"))
        )
    )
    weight = when(col("kind") == "merchant", row_count).otherwise(col("share"))
    return (
        _explode_name_features(merchants)
        .groupBy(*_FEATURE_KEY, "category_code")
        .agg(F.sum(weight).alias("seen"))
    )


def _explode_name_features(merchants: DataFrame) -> DataFrame:
    words = split("merchant", " ")
    stems = transform(words, lambda word: left(word, lit(STEM_LENGTH)))
    features_by_kind = map_from_arrays(
        lit(["merchant", "word", "stem"]), array(array("merchant"), words, stems)
    )
    return (
        merchants.select("*", explode(features_by_kind).alias("kind", "clues"))
        .withColumn("clue", explode(array_distinct("clues")))
        .drop("clues")
    )


def _top_category_per_key(votes: DataFrame, *keys: str) -> DataFrame:
    """Return each key's code with the highest weighted vote as `winner`, or the lowest if tied."""
    kind = col("kind")
    weight = when(kind == "merchant", MERCHANT_WEIGHT).when(kind == "stem", STEM_WEIGHT)
    # Decimal sums are order-independent, which keeps ties deterministic across runs.
    vote_total = F.sum((col("vote") * weight.otherwise(1.0)).cast("decimal(18,12)"))
    best = F.min(struct(-col("tally"), "category_code"))
    return (
        votes.groupBy(*keys, "category_code")
        .agg(vote_total.alias("tally"))
        .groupBy(*keys)
        .agg(best["category_code"].alias("winner"))
    )


def _merchant_feature() -> Column:
    return merchant_key(col("merchant_name"))


def _payment_feature() -> Column:
    return concat_ws("/", "channel", "txn_type", floor(log_amount()))
