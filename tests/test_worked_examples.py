"""Test report queries against hand-calculated results for small boundary-case datasets."""

from datetime import date, datetime, time, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyhouse.insights import queries as insights
from tallyhouse.operators import queries as operators
from tallyhouse.plans import queries as plans
from tallyhouse.quality import queries as quality
from tallyhouse.risk import queries as risk
from tallyhouse.sources.extracts import EXTRACT_TABLES
from tests.building import (
    make_arrow_table,
    to_sorted_tuples,
    make_fact_row,
    make_staged_row,
)


def day(number):
    """Return the date `number` days after Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(number)


def noon_on_day(number):
    return datetime.combine(day(number), time(12))


def make_payment_row(number=0, usd="10", **values):
    return make_fact_row(day(number), usd, **values)


def failed(number=0, usd="10", **values):
    return make_payment_row(number, usd, status="failed", **values)


def make_customer_feed_row(row_id, number, customer_id="C1", **values):
    return {
        "row_id": row_id,
        "customer_id": customer_id,
        "loaded_at": noon_on_day(number),
    } | values


def rate(line_no, number, currency, rate_to_usd=2.0):
    return dict(
        line_no=line_no,
        loaded_at=noon_on_day(number),
        currency=currency,
        rate_to_usd=rate_to_usd,
    )


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that writes input tables, runs a query and returns its sorted rows."""

    def run_query(query, fact=(), columns="", **tables):
        for name, spec in EXTRACT_TABLES.items():
            rows = fact if name == "fact_history" else tables.get(name, [])
            pq.write_table(make_arrow_table(spec, rows), tmp_path / f"{name}.parquet")
        return to_sorted_tuples(query(spark, str(tmp_path)), *columns.split())

    return run_query


def test_category_group_rollup(run):
    fact = [
        make_payment_row(usd="30"),
        make_payment_row(category_code=None),
        make_payment_row(usd="-20", category_code=""),
        failed(),
    ]
    categories = [{"category_id": 1, "category_code": "FUEL", "category_group": "Car"}]
    columns = "grain category_group category_code total_txns month_share"
    assert run(
        insights.category_group_rollup, fact, columns, dim_category=categories
    ) == [
        ("category", None, None, 1, 0.5),
        ("category", None, "", 1, -1.0),
        ("category", "Car", "FUEL", 1, 1.5),
        ("group", None, None, 2, -0.5),
        ("group", "Car", None, 1, 1.5),
        ("month", None, None, 3, 1.0),
    ]


def test_weekday_channel_mix(run):
    fact = [
        make_payment_row(),
        make_payment_row(7, "-1", channel="atm"),
        make_payment_row(channel="WEB"),
        make_payment_row(channel=None),
        failed(),
    ]
    channel_totals = ("0.00", "10.00", "-1.00", "0.00", "0.00", "20.00")
    assert run(insights.weekday_channel_mix, fact) == [
        ("FUEL", "Monday", *channel_totals, 4, "29.00")
    ]


def test_rolling_category_spend(run):
    rows = run(
        insights.rolling_category_spend,
        [
            make_payment_row(-1, "100"),
            make_payment_row(0, "10"),
            make_payment_row(29, "1"),
        ],
    )
    assert len(rows) == 31
    assert [rows[index][2:] for index in (0, 6, 7, 29, 30)] == [
        ("100.00", "100.00", "100.00", "100.00"),
        ("0.00", "110.00", "110.00", "10.00"),
        ("0.00", "10.00", "110.00", "10.00"),
        ("0.00", "0.00", "110.00", "10.00"),
        ("1.00", "1.00", "11.00", "11.00"),
    ]


def test_monthly_category_growth(run):
    totals = {
        "2023-01-05": "-10",
        "2023-02-05": "0",
        "2023-03-05": "5",
        "2024-01-05": "20",
    }
    fact = [make_fact_row(*item) for item in totals.items()]
    assert [row[4:] for row in run(insights.monthly_category_growth, fact)] == [
        (None, None, None, None),
        ("-10.00", None, 1.0, None),
        ("0.00", None, None, None),
        (None, "-10.00", None, 3.0),
    ]


def test_top_merchants_by_category(run):
    fact = [
        make_payment_row(merchant_name=name)
        for name in ("a", "B", "c", "D", "e", "z", "", None)
    ]
    fact.append(make_payment_row(usd="0.01", merchant_name="z", customer_id=None))
    columns = "place merchant_name total_txns customers"
    actual = run(insights.top_merchants_by_category, fact, columns)
    assert actual == [
        (1, "z", 2, 1),
        (2, "B", 1, 1),
        (3, "D", 1, 1),
        (4, "a", 1, 1),
        (5, "c", 1, 1),
    ]


def test_customer_spend_summary(run):
    fact = [
        make_payment_row(1),
        make_payment_row(2, category_code="ATM", account_id=""),
        failed(9, account_id="A2"),
    ]
    fact += [
        make_payment_row(3, "99", txn_type="credit"),
        make_payment_row(1, "50", category_code=None),
    ]
    customers = [{"customer_id": "C1"}, {"customer_id": "c1"}]
    assert run(insights.customer_spend_summary, fact, dim_customer=customers) == [
        ("C1", None, 5, 1, "70.00", "99.00", 1, "2024-01-02", "2024-01-04", "ATM"),
        ("c1", None, 0, 0, "0.00", "0.00", 0, None, None, None),
    ]


def test_spend_by_country_and_account_type(run):
    fact = [
        make_payment_row(),
        make_payment_row(customer_id="stranger"),
        make_payment_row(customer_id=None),
    ]
    customers = [{"customer_id": "C1", "country": ""}]
    assert run(
        insights.spend_by_country_and_account_type, fact, dim_customer=customers
    ) == [
        ("account_type", None, None, 3, "30.00", 2),
        ("all", None, None, 3, "30.00", 2),
        ("both", None, None, 2, "20.00", 1),
        ("both", "", None, 1, "10.00", 1),
        ("country", None, None, 2, "20.00", 1),
        ("country", "", None, 1, "10.00", 1),
    ]


def test_spend_by_country_as_of(run):
    actual = run(
        insights.spend_by_country_as_of,
        columns="country total_amount_usd",
        raw_transactions=[
            make_staged_row(n, f"T{n}", str(n), str(day(n)), customer_id="C1")
            for n in (4, 5, 8, 9)
        ],
        customer_feed=[
            make_customer_feed_row(3, 5, country="Later"),
            make_customer_feed_row(2, 5, country="Tied"),
            make_customer_feed_row(1, 9),
        ],
        dim_customer=[{"customer_id": "C1", "country": "First"}],
    )
    assert actual == [(None, "9.00"), ("First", "4.00"), ("Later", "13.00")]


def test_cohort_retention(run):
    fact = [
        make_payment_row(-1),
        make_payment_row(31),
        failed(0),
        make_payment_row(-20, customer_id="C2"),
        make_payment_row(customer_id=""),
    ]
    expected = [("2023-12-01", 0, 2, 2, 1.0), ("2023-12-01", 2, 1, 2, 0.5)]
    assert run(insights.cohort_retention, fact) == expected


def test_customer_spend_concentration(run):
    spend = {"a": "30", "B": "30", "c": "-20", "": "99"}
    fact = [
        make_payment_row(usd=usd, customer_id=customer)
        for customer, usd in spend.items()
    ]
    actual = run(
        insights.customer_spend_concentration, fact, "place customer_id running_share"
    )
    assert actual == [(1, "B", 0.75), (2, "a", 1.5), (3, "c", 1.0)]


def test_account_daily_balance(run):
    fact = [
        make_payment_row(0, txn_type="credit"),
        make_payment_row(1, "15"),
        make_payment_row(5, "30", txn_type="credit"),
    ]
    fact += [make_payment_row(2, txn_type="fee"), make_payment_row(account_id="")]
    assert [row[2:] for row in run(insights.account_daily_balance, fact)] == [
        ("10.00", "0.00", "10.00", "10.00"),
        ("0.00", "15.00", "-5.00", "-5.00"),
        ("30.00", "0.00", "25.00", "-5.00"),
    ]


def test_recurring_payments(run):
    # Intervals between payments are 28, 0 and 31 days; then 32 and 30; then 27, 30 and 30.
    fact = [
        make_payment_row(day_offset)
        for day_offset in (0, 28, 28, 59, 91, 121, 148, 178, 208)
    ]
    actual = run(insights.recurring_payments, fact, "first_date last_date payments")
    assert actual == [(str(day(0)), str(day(59)), 3), (str(day(148)), str(day(208)), 3)]


def test_reconcile_staging_to_fact(run):
    rows = [(1, None, "5", 1), (2, "", "7", 0), (3, "", "junk", 0), (4, "T", "1", 0)]
    staged = [
        make_staged_row(*row, loaded_at=noon_on_day(day_offset))
        for *row, day_offset in rows
    ]
    assert run(quality.reconcile_staging_to_fact, raw_transactions=staged) == [
        ("2024-01-01", 3, 1, 0, 2, "0.00", "8.00"),
        ("2024-01-02", 1, 0, 1, 0, "5.00", "0.00"),
    ]


def test_reconcile_marts(run):
    metrics = {"total_txns": 1, "total_amount_usd": Decimal(10)}
    actual = run(
        quality.reconcile_marts,
        [make_payment_row(0), make_payment_row(31, "10.01"), make_payment_row(100)],
        "txn_month marts_agree up_to_date",
        prior_daily_mart=[
            metrics | {"spend_date": day(day_offset)} for day_offset in (0, 31, 60)
        ],
        prior_monthly_mart=[
            metrics | {"txn_year": 2024, "txn_month": month} for month in (1, 2)
        ],
    )
    assert actual == [
        (1, True, True),
        (2, True, False),
        (3, False, False),
        (4, True, False),
    ]


def test_late_rows_restatement(run):
    fact = [make_payment_row(0, txn_id="fixed"), make_payment_row(5, txn_id="same")]
    rows = [("fixed", "12", 3), ("same", "10", 5), ("late", "3", 5), ("next", "4", 6)]
    staged = [
        make_staged_row(n, txn_id, usd, str(day(day_offset)))
        for n, (txn_id, usd, day_offset) in enumerate(rows)
    ]
    assert run(quality.late_rows_restatement, fact, raw_transactions=staged) == [
        ("2024-01-01", "FUEL", 1, 1, "10.00", "12.00", "2.00"),
        ("2024-01-06", None, 0, 1, "0.00", "3.00", "3.00"),
    ]


def test_duplicate_conflicts(run):
    staged = [
        make_staged_row(1, None),
        make_staged_row(2, ""),
        make_staged_row(3, "t"),
        make_staged_row(4, "T", "5.0"),
    ]
    staged += [make_staged_row(row_id, "T", "5.00", channel="") for row_id in (5, 6)]
    expected = [("", 2, 1, 1, 2, ""), ("T", 3, 2, 4, 6, "amount,channel")]
    assert run(quality.duplicate_conflicts, raw_transactions=staged) == expected


def test_staging_column_profile(run):
    staged = [
        make_staged_row(*row)
        for row in enumerate([None] * 3 + ["", "😀 ", "😀 ", "a", "a"])
    ]
    actual = run(quality.staging_column_profile, raw_transactions=staged)
    profile = {row[0]: row[1:] for row in actual}
    assert len(profile) == 11
    assert profile["txn_id"] == (3, 1, 2, 3, 2, "a", 2)
    assert profile["channel"] == (8, 0, 0, 0, None, None, 0)


def test_arrival_lag(run):
    fact = [
        make_payment_row(created_at=noon_on_day(lag))
        for lag in [-1] * 10 + [1] * 8 + [2, 40]
    ]
    assert run(quality.arrival_lag, fact) == [(2024, 1, "web", 20, 2, -1, 2, 40, 40)]


def test_orphan_references(run):
    actual = run(
        quality.orphan_references,
        [
            make_payment_row(),
            make_payment_row(1, customer_id=None, category_code=""),
            failed(2, customer_id=None),
        ],
        dim_customer=[{"customer_id": "C1"}],
        dim_category=[{"category_id": 1, "category_code": "FUEL"}],
    )
    assert actual == [
        ("category_code", "", 1, "10.00", "2024-01-02", "2024-01-02"),
        ("customer_id", None, 2, "20.00", "2024-01-02", "2024-01-03"),
    ]


def test_unrated_currency_exposure(run):
    fact = [make_payment_row(currency=code) for code in ("EUR", "", None)]
    fact.append(failed(0, "2000", currency=" eur"))
    assert run(
        quality.unrated_currency_exposure, fact, fx_rates=[rate(1, 0, "EUR")]
    ) == [
        (None, 1, 0, 1, "10.00", None),
        ("", 1, 0, 1, "10.00", None),
        (" eur", 1, 1, 1, "2000.00", "EUR"),
    ]


def test_daily_alerts(run):
    fact = (
        [make_payment_row(0, "1001")] * 50
        + [make_payment_row(1, "1001")] * 51
        + [failed(2), *[make_payment_row(2)] * 3]
    )
    fact += [
        failed(3),
        make_payment_row(3),
        make_payment_row(3, is_duplicate=True),
        failed(4),
        *[make_payment_row(4)] * 31,
    ]
    assert [row[3:] for row in run(risk.daily_alerts, fact)] == [
        ("0.00", 0, False, False, False, True),
        ("0.00", 0, True, False, False, False),
        ("25.00", 0, False, False, False, True),
        ("33.33", 1, False, True, True, False),
        ("3.12", 0, False, False, False, True),
    ]


def test_channel_failure_spikes(run):
    fact = [
        make_payment_row(0),
        failed(28),
        failed(57),
        make_payment_row(57),
        failed(58),
    ]
    assert [row[2:] for row in run(risk.channel_failure_spikes, fact)] == [
        (1, 0, 0, 0, False),
        (1, 1, 1, 0, True),
        (2, 1, 0, 0, False),
        (1, 1, 2, 1, False),
    ]


def test_merchant_failure_alerts(run):
    fact = [make_payment_row(merchant_name="")]
    for name, failed_count, pending_count in (("a", 5, 15), ("b", 6, 14), ("c", 19, 0)):
        fact += [failed(merchant_name=name)] * failed_count
        fact += [make_payment_row(merchant_name=name, status="pending")] * pending_count
    assert run(risk.merchant_failure_alerts, fact) == [
        ("a", 20, 5, "50.00", "150.00", "25.00", False),
        ("b", 20, 6, "60.00", "140.00", "30.00", True),
        ("c", 19, 19, "190.00", "0.00", "100.00", False),
    ]


def test_account_velocity_alerts(run):
    txn_counts = {0: 30, 30: 5, 31: 5, 100: 29, 101: 5, 200: 4}
    fact = [
        failed(day_offset)
        for day_offset, count in txn_counts.items()
        for _ in range(count)
    ]
    actual = run(risk.account_velocity_alerts, fact, "txn_date prior_txns")
    assert actual == [
        (str(day(n)), prior_txns)
        for n, prior_txns in ((0, 0), (31, 5), (100, 0), (101, 29))
    ]


def test_threshold_splitting(run):
    payments = [
        (0, "900"),
        (3, "1000"),
        (3, "899.99"),
        (3, "1000.01"),
        (6, "950"),
        (10, "950"),
    ]
    actual = run(
        risk.threshold_splitting, [make_payment_row(*payment) for payment in payments]
    )
    assert actual == [("C1", "2024-01-07", 3, "2850.00", "2024-01-01")]


def test_dormant_account_reactivation(run):
    fact = [
        make_payment_row(0),
        make_payment_row(89),
        failed(120),
        make_payment_row(179),
        make_payment_row(179, "2000"),
    ]
    expected = [("A1", str(day(179)), str(day(89)), 90, 2, "2010.00", True)]
    assert run(risk.dormant_account_reactivation, fact) == expected


def test_double_charges(run):
    fact = [
        make_payment_row(txn_id="A", created_at=noon_on_day(9)),
        make_payment_row(txn_id="b"),
        make_payment_row(txn_id="C"),
        make_payment_row(1),
    ]
    fact += [
        make_payment_row(usd="0"),
        make_payment_row(usd="0"),
        make_payment_row(merchant_name=""),
        make_payment_row(merchant_name=""),
    ]
    actual = run(risk.double_charges, fact, "txn_id original_txn_id charges")
    assert actual == [("A", "C", 3), ("b", "C", 3)]


def test_failed_payment_retries(run):
    fact = [failed(day_offset) for day_offset in (0, 1, 8, 9)] + [
        make_payment_row(8, txn_id=txn_id) for txn_id in "aB"
    ]
    fact += [failed(20, currency=""), make_payment_row(20, currency="")]
    actual = [row[3:] for row in run(risk.failed_payment_retries, fact)]
    assert actual == [(None, None), ("B", 7), ("B", 0), (None, None), (None, None)]


def test_merchant_risk_propagation(run):
    fact = [make_payment_row(txn_id=name, merchant_name=name) for name in "ab"]
    fact.append(make_payment_row(txn_id="c", merchant_name="c", customer_id="C2"))
    fraud_labels = [("a", True), ("a", None), ("c", True), ("c", False)]
    reviews = [
        {
            "review_id": n,
            "txn_id": txn_id,
            "is_fraud": is_fraud,
            "reviewed_at": noon_on_day(0),
        }
        for n, (txn_id, is_fraud) in enumerate(fraud_labels)
    ]
    assert run(risk.merchant_risk_propagation, fact, txn_reviews=reviews) == [
        ("a", 1, 1, pytest.approx(0.15 + 0.85 / 2)),
        ("b", 1, 0, pytest.approx(0.85 / 2)),
        ("c", 1, 0, 0),
    ]


def test_customer_history(run):
    feed = [
        make_customer_feed_row(2, 0),
        make_customer_feed_row(1, 0, city="Lost"),
        make_customer_feed_row(3, 1),
        make_customer_feed_row(9, 2, city=""),
        make_customer_feed_row(4, 3),
    ]
    columns = "version_no city valid_from valid_to is_current"
    assert run(plans.customer_history, columns=columns, customer_feed=feed) == [
        (1, None, str(noon_on_day(0)), str(noon_on_day(2)), False),
        (2, "", str(noon_on_day(2)), str(noon_on_day(3)), False),
        (3, None, str(noon_on_day(3)), None, True),
    ]


def test_fx_as_of_revaluation(run):
    fact = [
        make_payment_row(day_offset, "2.50", currency="GBP")
        for day_offset in (0, 1, 4, 5)
    ]
    rates = [rate(2, 1, "GBP", 9.0), rate(3, 1, "GBP", 1.27), rate(1, 5, "GBP")]
    assert [
        row[1:] for row in run(operators.fx_as_of_revaluation, fact, fx_rates=rates)
    ] == [
        (None, 1.0, "2.50", "0.00"),
        ("2024-01-02", 1.27, "3.17", "0.67"),
        ("2024-01-02", 1.27, "3.17", "0.67"),
        ("2024-01-06", 2.0, "5.00", "2.50"),
    ]


def test_flag_duplicates(run):
    staged = [
        make_staged_row(*row)
        for row in ((90_000, None), (5, "", "junk"), (6, "T"), (7, "T "))
    ]
    expected = [
        (5, "", 1, False),
        (6, "T", 1, False),
        (7, "T ", 1, False),
        (90_000, None, 2, True),
    ]
    assert run(operators.flag_duplicates, raw_transactions=staged) == expected


def test_top_categories(run):
    fact = [make_payment_row(category_code=code) for code in (None, "a", "B", "")] + [
        failed(usd="99")
    ]
    actual = run(operators.top_categories, fact, "place category_code")
    assert actual == [(1, ""), (2, "B"), (3, "a")]


def test_key_violations(run):
    actual = run(
        operators.key_violations,
        raw_transactions=[
            make_staged_row(*row) for row in enumerate([None, "", "", "T", "t"])
        ],
        fx_rates=[
            rate(n, 0, code) for n, code in enumerate([None, None, "EUR", "EUR"])
        ],
    )
    assert actual == [
        ("fx_rates", "EUR", "repeated", 2),
        ("raw_transactions", None, "null_key", 1),
        ("raw_transactions", "", "repeated", 2),
    ]


def test_table_row_counts(run):
    counts = dict(
        run(
            operators.table_row_counts,
            [make_payment_row()] * 2,
            landing_lines=[{"line_id": 1}],
        )
    )
    assert len(counts) == 10
    assert {name: n for name, n in counts.items() if n} == {
        "fact_history": 2,
        "landing_lines": 1,
    }


def test_status_rates_and_breakdown(run):
    statuses = ["failed", None, "", *["pending"] * 3, *["FAILED"] * 26]
    fact = [make_payment_row(status=status) for status in statuses]
    assert run(operators.status_rates, fact) == [(32, 1, 3, "3.12", "9.38")]
    assert run(operators.status_breakdown, fact) == [
        (None, 1, "3.12"),
        ("", 1, "3.12"),
        ("FAILED", 26, "81.25"),
        ("failed", 1, "3.12"),
        ("pending", 3, "9.38"),
    ]


@pytest.mark.parametrize(
    ("query", "at_the_limit", "one_more", "figures"),
    [
        (
            operators.alert_large,
            [failed(usd="1001")] * 50,
            make_payment_row(usd="1000.01"),
            (50, 51),
        ),
        (
            operators.alert_failure_rate,
            [failed(), *[make_payment_row()] * 3],
            failed(),
            ("25.00", "40.00"),
        ),
        (
            operators.alert_duplicates,
            [make_payment_row()],
            failed(is_duplicate=True),
            (0, 1),
        ),
    ],
)
def test_alert_fires_only_above_threshold(run, query, at_the_limit, one_more, figures):
    assert run(query, at_the_limit) == [(figures[0], False)]
    assert run(query, [*at_the_limit, one_more]) == [(figures[1], True)]
