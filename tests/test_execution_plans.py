"""Check the physical plan properties that job performance depends on at scale."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallyhouse.insights import queries as insights
from tallyhouse.matching import customers
from tallyhouse.operators import queries as operators
from tallyhouse.operators.dimensions import upsert_customers
from tallyhouse.operators.facts import build_fact
from tallyhouse.operators.rates import current_rates, join_fx_rates
from tallyhouse.plans.transform import run_transform
from tallyhouse.risk import queries as risk
from tallyhouse.schemas import FACT_TRANSACTIONS
from tallyhouse.sources.csv_records import read_records
from tallyhouse.sources.extracts import read_extracts, create_scratch_warehouse
from tallyhouse.sources.tables import Table
from tests.building import RUN_TIME, make_fact_row, make_fact_df, make_rates_df


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@pytest.fixture
def data_dir(data_root, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return str(data_root / "sf0.001")


def test_build_fact_shuffles_staging_once_after_partial_aggregation(spark, data_dir):
    staged_df, rate_history_df = read_extracts(
        spark, data_dir, "raw_transactions", "fx_rates"
    )
    plan = get_query_plan(
        build_fact(staged_df, current_rates(rate_history_df), RUN_TIME)
    )
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "txn_id",
        "currency",
    ]
    assert "partial_min_by" in plan
    assert "BroadcastHashJoin" in plan
    assert "Window" not in plan


def test_transform_shuffles_by_id_then_month_and_reads_fact_table_once(
    spark, data_dir, monkeypatch
):
    plans = {}
    reads = []
    original_replace = Table.replace
    original_read = Table.read

    def replace_spy(table, df, *args, **kwargs):
        plans[table.spec.name] = get_query_plan(df)
        original_replace(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "replace", replace_spy)
    monkeypatch.setattr(
        Table,
        "read",
        lambda table, *args: reads.append(table.spec) or original_read(table, *args),
    )
    warehouse = create_scratch_warehouse(spark, data_dir, "raw_transactions")
    run_transform(warehouse, RUN_TIME, make_rates_df(spark, GBP=2.0))
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)", plans[FACT_TRANSACTIONS.name]
    )
    assert shuffle_keys == ["txn_year", "txn_id"]
    assert reads.count(FACT_TRANSACTIONS) == 1


def test_read_after_upsert_prunes_partitions_without_shuffle(spark, warehouse):
    table = warehouse.table(FACT_TRANSACTIONS)
    table.replace(
        make_fact_df(spark, [make_fact_row(txn_id="T"), make_fact_row("2024-02-01")])
    )
    table.upsert(make_fact_df(spark, [make_fact_row(usd="5", txn_id="T")]), ["txn_id"])
    plan = get_query_plan(table.read().filter(col("txn_month") == 2))
    assert "hashpartitioning" not in plan
    assert re.search(r"PartitionFilters: \[[^\]]*txn_month#\d+ = 2", plan)


def test_flag_duplicates_shuffles_staged_rows_once(spark, no_broadcasts, data_dir):
    assert (
        get_query_plan(operators.flag_duplicates(spark, data_dir)).count("Exchange")
        == 4
    )


def test_upsert_shuffles_each_side_once(spark, data_dir):
    existing_df, feed_df = read_extracts(
        spark, data_dir, "dim_customer", "customer_feed"
    )
    assert (
        get_query_plan(
            upsert_customers(existing_df, feed_df, ["row_id"], RUN_TIME)
        ).count("Exchange")
        == 2
    )


def test_status_breakdown_uses_single_scan(spark, data_dir):
    assert (
        get_query_plan(operators.status_breakdown(spark, data_dir)).count("FileScan")
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        operators.daily_category_spend,
        operators.fx_as_of_revaluation,
        risk.double_charges,
    ],
)
def test_queries_respect_broadcast_threshold(spark, no_broadcasts, data_dir, query):
    assert not re.search(
        "Broadcast|Cartesian|Python", get_query_plan(query(spark, data_dir))
    )


def test_fx_join_splits_skewed_partition_when_rates_are_not_broadcast(
    spark, no_broadcasts, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(50_000, numPartitions=8).selectExpr(
        "id", "if(id < 9, id, 0) AS currency"
    )
    rate_history_df = spark.range(9).selectExpr(
        "id AS line_no", "id AS currency", "2.0D AS rate_to_usd"
    )
    joined_df = join_fx_rates(skewed_df, current_rates(rate_history_df))
    assert {row.rate_to_usd for row in joined_df.collect()} == {2.0}
    assert "skew=true" in get_query_plan(joined_df)


def test_dense_bucket_candidate_pairs_are_distributed_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(customers, "TILE_NAMES", 8)
    name_expr = "concat('common beginning', md5(string(id))) AS full_name"
    names_df = spark.range(300).selectExpr("id AS name_id", "'elm' AS city", name_expr)
    pairs_df = customers._candidate_pairs(names_df, 2)
    partition_sizes = [
        row["count"] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 300 * 299 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 3
    assert "Broadcast" not in get_query_plan(pairs_df)


def test_revaluation_does_not_shuffle_fact_table(spark, data_dir):
    plan = get_query_plan(operators.fx_as_of_revaluation(spark, data_dir))
    assert "Exchange" not in plan[: plan.index("fact_history")]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_query_plan(risk.threshold_splitting(spark, data_dir))
    assert "EqualTo(status,success)" in plan
    assert "GreaterThanOrEqual(amount_usd,900.00)" in plan
    assert "merchant_name" not in plan


def test_top_n_queries_apply_limit_before_shuffle(spark, data_dir):
    assert "TakeOrderedAndProject" in get_query_plan(
        operators.top_large_transactions(spark, data_dir)
    )
    plan = get_query_plan(insights.top_merchants_by_category(spark, data_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_month_filter_prunes_fact_table_partitions(spark, warehouse):
    fact_df = make_fact_df(
        spark, [make_fact_row("2024-01-01"), make_fact_row("2024-02-01")]
    )
    stored_df = warehouse.refresh_table(FACT_TRANSACTIONS, fact_df)
    plan = get_query_plan(stored_df.filter(col("txn_month") == 2))
    assert re.search(r"PartitionFilters: \[[^\]]*txn_month#\d+ = 2", plan)


def test_single_csv_file_is_scanned_once_in_parallel(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    path = tmp_path / "big.csv"
    path.write_text('plain,record\n"two\nlines",record\n' * 2000)
    records_df = read_records(spark, [str(path)]).withColumn(
        "task", spark_partition_id()
    )
    assert len({row.task for row in records_df.collect()}) > 8
    assert (
        get_query_plan(records_df).partition("== Initial Plan ==")[0].count("FileScan")
        == 1
    )
