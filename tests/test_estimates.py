"""Check that sketches and samples stay within their error bounds relative to exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col, date_from_unix_date, lit, when

from tallyhouse.insights import queries as insights
from tallyhouse.insights import sql
from tallyhouse.insights.estimates import rolling_active_customers
from tallyhouse.quality import queries as quality
from tallyhouse.quality.profiling import find_frequent_values
from tallyhouse.quality.sampling import stratified_sample
from tests.building import to_sorted_tuples
from tests.comparing import connect_duckdb


@pytest.fixture(params=["realistic", "awkward", "empty"])
def data_dir(request, data_root):
    if request.param == "realistic":
        return str(data_root / "sf0.1")
    return request.getfixturevalue(f"{request.param}_extract")


def run_duckdb_query(data_dir, statement):
    return connect_duckdb(data_dir).execute(statement).fetchall()


@pytest.mark.parametrize(
    ("query", "statement", "exact_columns"),
    [
        pytest.param(
            insights.approx_active_customers, sql.EXACT_ACTIVE_CUSTOMERS, 5, id="active"
        ),
        pytest.param(
            insights.approx_rolling_customers,
            sql.EXACT_ROLLING_CUSTOMERS,
            2,
            id="rolling",
        ),
    ],
)
def test_approx_distinct_customers_within_tolerance(
    spark, data_dir, query, statement, exact_columns
):
    estimates = {
        row[:exact_columns]: row[exact_columns:]
        for row in query(spark, data_dir).collect()
    }
    expected = {
        row[:exact_columns]: row[exact_columns:]
        for row in run_duckdb_query(data_dir, statement)
    }
    assert estimates.keys() == expected.keys()
    for key, exact_counts in expected.items():
        assert estimates[key] == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_distinct_customers_at_high_cardinality(spark):
    fact_df = spark.range(1_000_000).select(
        col("id").cast("string").alias("customer_id"),
        date_from_unix_date((col("id") % 10).cast("int")).alias("txn_date"),
        lit("success").alias("status"),
    )
    last_day = max(rolling_active_customers(fact_df).collect())
    assert last_day[2:] == pytest.approx((100_000, 700_000, 1_000_000), rel=0.03)


def test_approx_percentiles_within_rank_error(spark, data_dir):
    groups = run_duckdb_query(
        data_dir,
        """SELECT txn_year, txn_month, category_code, list_sort(list(amount_usd))
           FROM fact_history WHERE status = 'success' GROUP BY ALL""",
    )
    estimates = {
        row[:3]: row
        for row in insights.approx_amount_percentiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(groups)
    for *key, amounts in groups:
        row, n = estimates[tuple(key)], len(amounts)
        assert row.total_txns == n
        for quantile, amount in zip((0.5, 0.9, 0.99), row[4:]):
            min_rank, max_rank = bisect_left(amounts, amount) + 1, bisect_right(
                amounts, amount
            )
            assert any(
                abs(rank - quantile * n) <= 0.002 * n + 1
                for rank in range(min_rank, max_rank + 1)
            )


def test_frequent_key_counts_within_tolerance(spark, data_dir):
    estimates = {
        (column, key): n
        for column, key, n in quality.frequent_staging_keys(spark, data_dir).collect()
    }
    columns = ("customer_id", "account_id", "merchant_name")
    rows = run_duckdb_query(
        data_dir, f"SELECT {', '.join(columns)} FROM raw_transactions"
    )
    exact_counts = Counter(
        key for row in rows for key in zip(columns, row) if key[1] is not None
    )
    assert {
        key for key, n in exact_counts.items() if n >= 0.01 * len(rows)
    } <= estimates.keys()
    for key, n in estimates.items():
        assert exact_counts[key] >= 0.009 * len(rows)
        assert n == pytest.approx(exact_counts[key], abs=0.001 * len(rows))


def test_finds_frequent_value_at_threshold_in_high_cardinality_column(spark):
    row_id = col("id")
    repeated_value = when(row_id % 100 == 0, "just enough").when(
        row_id % 112 == 1, "too rare"
    )
    value = repeated_value.otherwise(row_id.cast("string"))
    actual = find_frequent_values(
        spark.range(1_000_000).select(value.alias("key")), ["key"]
    ).collect()
    assert [row.key_value for row in actual] == ["just enough"]
    assert actual[0].approx_rows == pytest.approx(10_000, abs=500)


def test_audit_sample_fills_every_stratum(spark, data_dir):
    sample = quality.audit_sample(spark, data_dir).collect()
    rows = run_duckdb_query(
        data_dir,
        "SELECT txn_id, category_code, is_large_txn, txn_date, amount_usd FROM fact_history",
    )
    stratum_sizes = Counter(row[1:3] for row in rows)
    assert len({row[:5] for row in sample} & set(rows)) == len(sample)
    assert Counter(row[1:3] for row in sample) == {
        key: min(n, 100) for key, n in stratum_sizes.items()
    }
    assert all(row.stratum_rows == stratum_sizes[row[1:3]] for row in sample)
    assert sum(row.weight for row in sample) == pytest.approx(len(rows))


def test_stratified_sample_is_uniform_and_deterministic(spark):
    def sample_keys(df, seed=0):
        return to_sorted_tuples(
            stratified_sample(df, ["stratum"], "key", 2000, seed), "key"
        )

    df = spark.range(100_000).selectExpr(
        "format_string('T%06d', id) AS key", "1 AS stratum"
    )
    sample = sample_keys(df)
    for digit_index in (2, 6):
        assert all(
            140 < n < 260
            for n in Counter(key[digit_index] for (key,) in sample).values()
        )
    assert sample_keys(df.repartition(7)) == sample
    assert sample_keys(df, seed=1) != sample
