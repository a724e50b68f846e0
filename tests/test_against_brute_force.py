"""Test optimized jobs against brute-force reference implementations. All names are synthetic."""

import random
from decimal import Decimal
from fractions import Fraction
from itertools import combinations
from statistics import mean, median_low, pvariance

import pytest

from tallyhouse import schemas
from tallyhouse.matching.customers import identity_clusters, find_similar_names
from tallyhouse.risk.amounts import (
    compute_sigma_clipped_thresholds,
    detect_customer_outliers,
)
from tallyhouse.risk.networks import compute_exposure_hops
from tests.building import (
    RUN_TIME,
    to_sorted_tuples,
    make_fact_row,
    make_fact_df,
    make_dataframe,
)
from tests.comparing import assert_same_rows


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def clip_until_stable(amounts):
    values = list(map(Fraction, amounts))
    while True:
        avg, variance = mean(values), pvariance(values)
        inliers = [x for x in values if x <= avg or (x - avg) ** 2 <= 9 * variance]
        if len(inliers) == len(values):
            return (
                len(values),
                len(amounts) - len(values),
                float(avg) + 3 * float(variance) ** 0.5,
            )
        values = inliers


def dollars(rng, sigma):
    return Decimal(1 + int(rng.lognormvariate(7, sigma))) / 100


@pytest.mark.parametrize(
    ("max_edits", "long_name"), [(1, 28), (2, 28), (3, 28), (1, 4), (2, 5)]
)
def test_similar_names_match_brute_force(spark, monkeypatch, max_edits, long_name):
    monkeypatch.setattr("tallyhouse.matching.customers.LONG_NAME", long_name)
    monkeypatch.setattr("tallyhouse.matching.customers.TILE_NAMES", 16)
    rng = random.Random(max_edits)
    names = ["".join(rng.choices("aaé😀b", k=rng.randrange(1, 9))) for _ in range(150)]
    names += ["z" * 100, "z" * 98, "z" * 50 + "y" + "z" * 49]
    names_by_id = {f"C{i:03d}": name for i, name in enumerate(names)}
    rows = (
        {"customer_id": key, "full_name": name, "city": "Elm"}
        for key, name in names_by_id.items()
    )
    pairs = (
        (a, b, edit_distance(names_by_id[a], names_by_id[b]))
        for a, b in combinations(names_by_id, 2)
    )
    result_df = find_similar_names(
        make_dataframe(spark, schemas.DIM_CUSTOMER, rows), max_edits
    )
    assert to_sorted_tuples(result_df) == [
        pair for pair in pairs if pair[2] <= max_edits
    ]


def test_sigma_clipped_thresholds_match_brute_force(spark):
    rng = random.Random(6)
    groups = {
        f"random {n}": [dollars(rng, n % 4 + 0.5) for _ in range(rng.randrange(1, 150))]
        for n in range(24)
    }
    groups |= {
        "single": [Decimal("0.07")],
        "equal": [Decimal("0.10")] * 30,
        "exactly on the limit": [Decimal("0.10")] * 9 + [Decimal("0.70")],
        "just beyond the limit": [Decimal("0.10")] * 10 + [Decimal("0.70")],
        "skewed left": [Decimal("1")] * 3 + [Decimal("100")] * 60 + [Decimal("9000")],
        "as big as can be": [Decimal("9999999999999.99")] * 40 + [Decimal("1")],
    }
    rows = [
        make_fact_row(usd=x, category_code=code)
        for code, group in groups.items()
        for x in group
    ]
    expected = [
        (code, len(group), *clip_until_stable(group)) for code, group in groups.items()
    ]
    assert_same_rows(
        compute_sigma_clipped_thresholds(make_fact_df(spark, rows)).collect(), expected
    )


@pytest.mark.parametrize("max_array_debits", [0, 30, 10_000])
def test_outliers_match_brute_force_for_each_median_strategy(spark, max_array_debits):
    rng = random.Random(8)
    rows, expected = [], []
    for size in (9, 10, 11, 30, 31, 400):
        debits = [
            make_fact_row(usd=dollars(rng, 2) - 5, customer_id=f"C{size}")
            for _ in range(size)
        ]
        median = median_low(row["amount_usd"] for row in debits)
        median_abs_deviation = median_low(
            abs(row["amount_usd"] - median) for row in debits
        )
        outliers = [
            row
            for row in debits
            if row["amount_usd"] > median + 10 * median_abs_deviation
        ]
        rows += debits
        expected += [
            (row["txn_id"], median, median_abs_deviation)
            for row in outliers
            if size >= 10
        ]
    result_df = detect_customer_outliers(
        make_fact_df(spark, rows), max_array_debits=max_array_debits
    )
    assert result_df.dtypes[-1] == ("deviation_usd", "decimal(16,2)")
    assert_same_rows(
        result_df.select("txn_id", "median_usd", "deviation_usd").collect(), expected
    )


def test_exposure_hops_use_nearest_fraud_source(spark):
    rows = [
        make_fact_row(
            txn_id=f"T{n}-{account}", customer_id=f"C{n}", account_id=f"A{account}"
        )
        for n in range(9)
        for account in (n, n + 1)
    ]
    reviews = (
        {
            "review_id": n,
            "txn_id": f"T{n}-{n}",
            "is_fraud": True,
            "reviewed_at": RUN_TIME,
        }
        for n in (0, 8)
    )
    result_df = compute_exposure_hops(
        make_fact_df(spark, rows), make_dataframe(spark, schemas.TXN_REVIEWS, reviews)
    )
    assert to_sorted_tuples(result_df) == [
        (f"C{n}", min(n, 8 - n), "C0" if n <= 4 else "C8") for n in range(9)
    ]


def test_transitive_email_and_phone_matches_form_one_cluster(spark):
    shuffled_keys = random.Random(9).sample(range(60), 60)
    rows = (
        {
            "customer_id": f"C{key:02d}",
            "email": f"{n // 2}@x.example",
            "phone": f"{-(-n // 2):07d}",
        }
        for n, key in enumerate(shuffled_keys)
    )
    result_df = identity_clusters(make_dataframe(spark, schemas.DIM_CUSTOMER, rows))
    assert to_sorted_tuples(result_df) == [
        (f"C{key:02d}", "C00", 60) for key in range(60)
    ]
