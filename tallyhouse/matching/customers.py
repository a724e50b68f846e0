"""Detection of duplicate customer registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sequence,
    substr,
    trim,
    when,
    xxhash64,
)

from tallyhouse.functions.text import ascii_lower, filled, remove_char_at
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import HotKeys, salted_join
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.session import get_shuffle_parallelism, repartition_for_fanout

MIN_PHONE_DIGITS = 7

# Names at least this long are blocked by segment, as they would have too many deletion variants.
LONG_NAME = 28
# A task compares at most this many names in a bucket with the bucket's other names.
TILE_NAMES = 256

_NAME = ("city", "full_name")
_NAMES_PER_TASK = 20_000


def find_similar_names(customers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find all pairs of customers in the same city with names within edit distance `max_edits`.

    Case and surrounding spaces are ignored. Matching names share a deletion variant, obtained by
    deleting at most `max_edits` characters from each (Bocek, Hunt and Stiller, 2007). Variants
    serve as blocking keys, so the cost scales with the number of near matches rather than the
    size of the city. Identical names are deduplicated before the search, and long names are
    blocked on an unedited segment instead (Li, Deng, Wang and Feng, 2011).
    """
    normalized_cols = (ascii_lower(trim(column)).alias(column) for column in _NAME)
    customer_names = customers.select("customer_id", *normalized_cols).filter(
        filled(*_NAME)
    )
    names = materialize(
        customer_names.groupBy(*_NAME)
        .agg(count("*").alias("bearers"))
        .withColumn("name_id", monotonically_increasing_id())
    )
    exact_matches = names.filter(col("bearers") > 1).select(*_NAME, "full_name", lit(0))
    name_pairs = _find_name_pairs(names, max_edits).union(exact_matches)

    hot_keys = HotKeys.find(customer_names, _NAME)
    partial_pairs = hot_keys.join(customer_names, name_pairs, "customer_id").select(
        "city",
        col("other_name").alias("full_name"),
        col("customer_id").alias("other_id"),
        "edits",
    )
    ids = ("customer_id", "other_id")
    return (
        hot_keys.join(customer_names, partial_pairs, "customer_id")
        .filter((col("edits") > 0) | (col("customer_id") < col("other_id")))
        .select(
            least(*ids).alias("customer_a"), greatest(*ids).alias("customer_b"), "edits"
        )
    )


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Assign each customer to a cluster linked transitively by shared emails and phone numbers."""
    components = connected_components(_shared_contact_edges(customers))
    members = materialize(components.withColumnRenamed("node", "customer_id"))
    clusters = members.groupBy("component").agg(
        F.min("customer_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    assignments = salted_join(members, clusters, ["component"], "customer_id")
    return customers.join(assignments, "customer_id", "left").select(
        "customer_id",
        coalesce("cluster_id", "customer_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _shared_contact_edges(customers: DataFrame) -> DataFrame:
    """Build an edge from each customer sharing a contact to the lowest `customer_id` that has it.

    A widely shared placeholder address therefore produces one edge per customer rather than one
    per pair.
    """
    email = ascii_lower(trim("email"))
    phone = regexp_replace("phone", "[^0-9]", "")
    valid_contacts = array(
        when(email.contains("@"), email),
        when(F.length(phone) >= MIN_PHONE_DIGITS, phone),
    )
    contacts = customers.select(
        "customer_id", explode(valid_contacts).alias("contact")
    ).dropna()
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("customer_id").alias("first_holder"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = salted_join(contacts, shared_contacts, ["contact"], "customer_id")
    return edges.select("customer_id", "first_holder")


def _find_name_pairs(names: DataFrame, max_edits: int) -> DataFrame:
    """Return each inexact name match once, as `city`, `full_name`, `other_name` and `edits`."""
    candidates = _candidate_pairs(names, max_edits).distinct()
    other_names = names.select("name_id", *_NAME).toDF(
        "other_name_id", "city", "other_name"
    )
    edit_distance = levenshtein("full_name", "other_name", max_edits)
    return (
        candidates.join(names, "name_id")
        .join(other_names, ["other_name_id", "city"])
        .select(*_NAME, "other_name", edit_distance.alias("edits"))
        .filter(col("edits") > 0)
    )


def _candidate_pairs(names: DataFrame, max_edits: int) -> DataFrame:
    """Return same-bucket pairs (`name_id` < `other_name_id`) where either has `owns` set."""
    names = repartition_for_fanout(names, "name_id", _NAMES_PER_TASK)
    length = F.length("full_name")
    entries = _deletion_variant_hashes(
        names.filter(length < LONG_NAME + max_edits), max_edits
    ).union(_segment_hashes(names.filter(length >= LONG_NAME), max_edits))
    is_shared = (F.min("name_id") < F.max("name_id")) & bool_or("owns")
    buckets = (
        entries.groupBy("bucket")
        .agg(is_shared.alias("shared"), ceil(count("*") / TILE_NAMES).alias("tiles"))
        .filter("shared")
    )
    # Spark's size estimate ignores rows added by `explode`, so without the hint it might broadcast.
    members = materialize(
        entries.join(materialize(buckets).hint("shuffle_hash"), "bucket")
    )
    n_tiles = col("tiles")
    n_partitions = get_shuffle_parallelism(names.sparkSession)
    indexed = members.filter("owns").withColumn(
        "tile", pmod(xxhash64("name_id"), n_tiles)
    )
    probes = members.withColumn("tile", explode(sequence(lit(0), n_tiles - 1)))
    # A fixed partition count stops AQE, which sees only small inputs, from coalescing the tiles.
    left, right = (
        side.repartition(n_partitions, "bucket", "tile") for side in (indexed, probes)
    )
    left_id, right_id = ids = col("owner.name_id"), col("visitor.name_id")
    return (
        left.alias("owner")
        .join(right.alias("visitor").hint("merge"), ["bucket", "tile"])
        .filter(
            when(col("visitor.owns"), left_id < right_id).otherwise(left_id != right_id)
        )
        .select(least(*ids).alias("name_id"), greatest(*ids).alias("other_name_id"))
    )


def _segment_hashes(names: DataFrame, max_edits: int) -> DataFrame:
    """Hash each name's segments (flagged `owns`) and substrings that may match another name's.

    Of `max_edits + 1` segments, at least one is unedited and shifts by at most `max_edits`.
    """
    name_length = F.length("full_name")
    length = col("length")
    segment_idx = col("part")
    start, end = (
        floor(i * length / (max_edits + 1)).cast("int")
        for i in (segment_idx, segment_idx + 1)
    )
    segment = substr("full_name", start + col("shift") + 1, end - start)
    return (
        names.withColumn(
            "length", explode(sequence(name_length - max_edits, name_length))
        )
        .withColumn("part", explode(lit(list(range(max_edits + 1)))))
        .withColumn("shift", explode(lit(list(range(-max_edits, max_edits + 1)))))
        .filter(start + col("shift") >= 0)
        .select(
            xxhash64("city", length, segment_idx, segment).alias("bucket"),
            "name_id",
            ((length == name_length) & (col("shift") == 0)).alias("owns"),
        )
    )


def _deletion_variant_hashes(names: DataFrame, max_deletions: int) -> DataFrame:
    """Hash each distinct deletion variant of each name together with its city.

    To avoid duplicate variants, characters are deleted from right to left, skipping any that
    equals the next character. Position 0 means no further deletions.
    """
    variant = col("remainder")
    pos = col("deleted_at")
    next_positions = sequence(lit(0), greatest(pos - 1, lit(0)))
    is_run_end = substr(variant, pos, lit(1)) != substr(variant, pos + 1, lit(1))

    variants = names.withColumns(
        {"remainder": col("full_name"), "deleted_at": F.length("full_name") + 1}
    )
    for _ in range(max_deletions):
        variants = (
            variants.withColumn("deleted_at", explode(next_positions))
            .filter((pos == 0) | is_run_end)
            .withColumn("remainder", remove_char_at(variant, pos))
        )
    bucket = xxhash64("city", variant).alias("bucket")
    return variants.select(bucket, "name_id", lit(True).alias("owns"))
