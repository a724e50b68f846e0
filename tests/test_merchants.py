"""Check merchant name resolution. All names are synthetic, and misspellings are intentional."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from tallyhouse.matching.merchants import resolve_merchants
from tallyhouse.matching.queries import merchant_name_resolution
from tallyhouse.sources.extracts import read_extract
from tests.building import to_sorted_tuples, make_fact_row, make_fact_df
from tests.comparing import connect_duckdb

CAFE = "Quillon Street Café"
SPELLINGS = {
    "QUILLON STREET CAFÉ": "format",
    " quillon  street  cafe ": "format",
    "Quillon Street Café #12": "format",
    "SQ *Quillon Street Cafe 0042": "format",
    "PAY*QUILLON STRE": "cut_off",
    "Quillon Street C": "cut_off",
    "Quillon Stroet Café": "typo",
    "Quilon Street Café": "typo",
    "Quillon Streeet Café": "typo",
    "Qiullon Street Café": "typo",
    "QuillonStreet Café": "typo",
}


def collect_merchant_matches(spark, counts_by_name, category_of=lambda name: "DINING"):
    rows = [
        make_fact_row(merchant_name=name, category_code=category_of(name))
        for name, count in counts_by_name.items()
        for _ in range(count)
    ]
    matches = resolve_merchants(make_fact_df(spark, rows)).collect()
    return {row.merchant_name: (row.merchant, row.matched_by) for row in matches}


def test_name_variants_resolve_to_canonical_merchant(spark):
    matches = collect_merchant_matches(
        spark, {CAFE: 40, None: 2, "": 2, **dict.fromkeys(SPELLINGS, 1)}
    )
    assert matches == {CAFE: (CAFE, "same")} | {
        name: (CAFE, match_type) for name, match_type in SPELLINGS.items()
    }


def test_distinct_merchants_with_similar_names_are_not_merged(spark):
    counts_by_name = {
        "Tarvo Market": 300,
        "Tarva Market": 12,
        "Tarvo Market Ltd": 30,
        "BP": 50,
        "BQ": 1,
        "商店": 1,
        "***": 1,
        "#1": 1,
    }
    assert collect_merchant_matches(spark, counts_by_name, category_of=str.upper) == {
        name: (name, "same") for name in counts_by_name
    }


def test_frequent_similar_names_are_not_merged_even_in_same_category(spark):
    counts_by_name = {"Tarvo Market": 300, "Tarva Market": 150, "BP": 50, "BQ": 5}
    assert collect_merchant_matches(spark, counts_by_name) == {
        name: (name, "same") for name in counts_by_name
    }


def test_frequent_truncations_and_short_name_typos_are_resolved(spark):
    matches = collect_merchant_matches(
        spark, {CAFE: 400, "Quillon Street C": 300, "Zorba": 100, "Zorbs": 3}
    )
    assert matches["Quillon Street C"] == (CAFE, "cut_off")
    assert matches["Zorbs"] == ("Zorba", "typo")


def test_mapping_is_unchanged_when_rows_are_replicated(spark, data_root):
    fact_df = read_extract(spark, str(data_root / "sf0.01"), "fact_history")
    replicated_df = fact_df.withColumn("copy", explode(lit(list(range(10)))))
    columns = ("merchant_name", "merchant", "matched_by")
    assert to_sorted_tuples(
        resolve_merchants(replicated_df), *columns
    ) == to_sorted_tuples(resolve_merchants(fact_df), *columns)


@pytest.mark.parametrize("extract", ["awkward_extract", "empty_extract"])
def test_resolution_preserves_transaction_counts_and_amounts(spark, request, extract):
    data_dir = request.getfixturevalue(extract)
    statement = """SELECT count(DISTINCT merchant_name), sum(1), sum(amount_usd)
                   FROM fact_history WHERE merchant_name <> ''"""
    totals_df = merchant_name_resolution(spark, data_dir).agg(
        F.count("*"), F.sum("txns"), F.sum("total_amount_usd")
    )
    assert (
        tuple(totals_df.first())
        == connect_duckdb(data_dir).execute(statement).fetchone()
    )


def test_merged_name_variants_share_category_and_customers(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    connection = connect_duckdb(data_dir)
    connection.register(
        "spellings", merchant_name_resolution(spark, data_dir).toArrow()
    )
    category_agreement = connection.execute(
        """WITH usual AS (
               SELECT merchant_name, mode(category_code) AS code FROM fact_history GROUP BY ALL)
           SELECT matched_by, avg((own.code = merchant.code)::INT) FROM spellings
           JOIN usual own USING (merchant_name)
           JOIN usual merchant ON merchant.merchant_name = spellings.merchant GROUP BY ALL"""
    ).fetchall()
    assert {match_type for match_type, _ in category_agreement} == {
        "same",
        "format",
        "cut_off",
        "typo",
    }
    assert all(rate > 0.85 for _, rate in category_agreement)

    # Customer overlap is an independent check: matching ignores it, and random matches score low.
    customer_overlap = connection.execute(
        """SELECT avg((regular.customer_id IS NOT NULL)::INT) FROM spellings
           JOIN fact_history own USING (merchant_name)
           LEFT JOIN (SELECT DISTINCT merchant_name, customer_id FROM fact_history) regular
               ON regular.merchant_name = merchant AND regular.customer_id = own.customer_id
           GROUP BY matched_by"""
    ).fetchall()
    assert all(rate > 0.35 for (rate,) in customer_overlap)
