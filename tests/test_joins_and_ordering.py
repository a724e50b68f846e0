"""Check that skew-resistant operators return the same results as their naive equivalents."""

import random
import statistics

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    floor,
    lag,
    lit,
    pmod,
    row_number,
    sort_array,
    when,
    xxhash64,
)

from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import (
    SALT_COLUMN,
    HotKeys,
    as_of_join,
    null_safe_join,
    salted_join,
)
from tallyhouse.operators.ordering import (
    RANGE_COLUMN,
    assign_ids,
    assign_range_blocks,
    lower_median,
    add_running_totals,
    with_previous,
)
from tallyhouse.runtime.session import get_shuffle_parallelism
from tests.building import to_sorted_tuples


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows where a third share one hot key and about a tenth have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, "hot").when(
        row_id % 7 != 0, (row_id % 500).cast("string")
    )
    value = pmod(xxhash64(row_id), lit(2000)) - 500
    return spark.range(6000).select(row_id, key.alias("key"), value.alias("value"))


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = table(
        spark, key=["hot", "hot", "1", "absent", None], label=[1, 2, 3, 4, 5]
    )
    joined_df = salted_join(skewed, lookup_df, ["key"], "id", how)
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        skewed.join(lookup_df, "key", how)
    )


def test_only_hot_keys_are_salted(skewed):
    hot_keys = HotKeys.find(skewed, ["key"])
    bucket_sizes = (
        hot_keys.scatter(skewed, "id").groupBy("key", SALT_COLUMN).count().collect()
    )
    assert {row.key for row in bucket_sizes if row[SALT_COLUMN]} == {"hot", None}
    assert max(row["count"] for row in bucket_sizes) < 6000 / get_shuffle_parallelism(
        skewed.sparkSession
    )


def test_null_safe_full_join(spark):
    left_df = table(spark, key=[None, "", "a"], one=[1, 2, 3])
    right_df = table(spark, key=[None, "b"], other=[4, 5])
    assert to_sorted_tuples(null_safe_join(left_df, right_df, ["key"], "full")) == [
        (None, 1, 4),
        ("", 2, None),
        ("a", 3, None),
        ("b", None, 5),
    ]


@pytest.mark.parametrize(
    ("forward", "found"),
    [(False, [None, None, 2, 2, 4]), (True, [None, 2, 2, 4, None])],
)
def test_as_of_join_is_inclusive_and_never_matches_null_keys(spark, forward, found):
    left_df = table(spark, key=[None, "a", "a", "a", "a"], time=[3, 1, 2, 3, 5])
    right_df = table(
        spark, key=["a", "a", None, "b"], time=[2, 4, 3, 1], note=["x", None, "y", "z"]
    )
    joined_df = as_of_join(left_df, right_df, ["key"], "time", forward)
    assert [
        row[2] for row in to_sorted_tuples(joined_df, "key", "time", "match.time")
    ] == found


def test_running_totals_match_window_sum(skewed):
    measures = {"place": lit(1), "sum": col("value")}
    actual_df = add_running_totals(
        skewed, ["key"], floor(col("id") / 700), ["id"], measures
    )
    window = Window.partitionBy("key").orderBy("id")
    expected_df = skewed.withColumns(
        {name: F.sum(value).over(window) for name, value in measures.items()}
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(expected_df)


def test_range_blocks_split_hot_key_and_preserve_order(skewed, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    order_by = [desc("key"), asc("id")]
    blocks_df = assign_range_blocks(skewed, order_by)
    assert blocks_df.filter("key = 'hot'").select(RANGE_COLUMN).distinct().count() > 2
    ranked_df = add_running_totals(
        blocks_df, [], col(RANGE_COLUMN), order_by, {"place": lit(1)}
    )
    expected_df = blocks_df.withColumn(
        "place", row_number().over(Window.orderBy(order_by))
    )
    assert to_sorted_tuples(ranked_df) == to_sorted_tuples(expected_df)


def test_with_previous_matches_window_lag(skewed):
    value = when(col("value") > 0, col("value"))
    actual_df = with_previous(
        skewed, ["key"], floor(col("id") / 700), ["id"], value, "before"
    )
    expected_df = skewed.withColumn(
        "before", lag(value).over(Window.partitionBy("key").orderBy("id"))
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(expected_df)


def test_ids_have_no_gaps(skewed):
    numbered_df = assign_ids(
        skewed.withColumnRenamed("id", "row"), ["key", "row"], start=2**40
    )
    ids = [row[2] for row in to_sorted_tuples(numbered_df, "key", "row", "id")]
    assert ids == list(range(2**40, 2**40 + 6000))


def test_lower_median_is_exact(skewed):
    groups = skewed.dropna().groupBy("key").agg(collect_list("value")).collect()
    expected = {
        key: statistics.median_low(values) for key, values in groups if len(values) >= 7
    }
    histogram_df = skewed.dropna().groupBy("key", "value").count()
    medians_df = lower_median(histogram_df, ["key"], "value", "count", min_rows=7)
    assert dict(medians_df.collect()) == expected


def test_connected_components_handle_long_chains_stars_and_pairs(spark):
    chain = random.Random(5).sample(range(300), 300)
    expected = [
        chain,
        list(range(300, 400)),
        list(range(1000, 1500)),
        [2000, 2001],
        [2003, 2002],
    ]
    edges = [
        *zip(chain, chain[1:]),
        *((node, node + 1) for node in range(300, 399)),
        *((node, 1499) for node in range(1000, 1500)),
        *map(tuple, expected[3:] * 2),
    ]
    src_nodes, dst_nodes = map(list, zip(*edges))
    components_df = connected_components(table(spark, one=src_nodes, other=dst_nodes))
    members = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in members) == sorted(map(sorted, expected))
