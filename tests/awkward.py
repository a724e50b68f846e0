"""Synthetic extracts for edge-case tests: one full of schema-valid dirty data, one empty.

Values are drawn from small pools, so ties, duplicates and near duplicates are common. Sampling is
skewed towards the first value of each pool to create hot keys.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from tallyhouse.sources.extracts import EXTRACT_TABLES
from tests.building import make_arrow_table, make_fact_row

CUSTOMERS = ["C1", "c1", "C1 ", "", None, "Ç2", *(f"C{n}" for n in range(2, 14))]
ACCOUNTS = ["A1", "a1", "", None, *(f"A{n}" for n in range(2, 8))]
MERCHANTS = ["Shop", "shop", "", None, 'Bar, "Nook"', "Two\nLines", "商店", "😀"]
CODES = ["FUEL", "fuel", "FUEL ", "", None, "RENT", "￮", "😀"]
CURRENCIES = ["USD", "USD", "USD", "GBP", "gbp", " GBP", "JPY", "", None]
STATUSES = [
    "success",
    "success",
    "success",
    "failed",
    "failed",
    "pending",
    "SUCCESS",
    "",
    None,
]
TXN_TYPES = ["debit", "debit", "debit", "credit", "DEBIT", "refund", "", None]
CHANNELS = ["web", "WEB", "pos", "atm", "", None]
USD_AMOUNTS = [
    "950.00",
    "1000.00",
    "1000.01",
    "900.00",
    "899.99",
    "0.00",
    "-2.50",
    "2.50",
    "0.01",
]
AMOUNTS = [
    "2.50",
    "1.50",
    "1.005",
    "-1.005",
    " 1_000 ",
    "1e3",
    ".5",
    "5.",
    "12d",
    "NaN",
    "",
    None,
]
DATES = [
    "2024-01-31",
    "2024-2-29",
    "2024-03- 1",
    "2023-02-29",
    "0001-01-01",
    "9999-12-31",
    None,
]
NAMES = [
    "Ann Lee",
    "ann lee ",
    "Ann Le",
    "Anne Lea",
    "nnA Lee",
    "Añn Lée",
    "A",
    "😀b",
    "",
    None,
]
FIRST_DAY = date(2023, 11, 28)
DAY_OFFSETS = [
    0,
    1,
    6,
    7,
    8,
    28,
    29,
    31,
    34,
    59,
    60,
    62,
    90,
    91,
    100,
    190,
    281,
    366,
    397,
]


def write_empty_extract(output_dir):
    _write(output_dir, dict.fromkeys(EXTRACT_TABLES, []))


def write_edge_case_extract(output_dir, seed=7):
    rng = _RandomRowGenerator(seed)
    known_ids = [
        customer_id for customer_id in CUSTOMERS[:-2] if customer_id is not None
    ]
    daily_mart_keys = [
        (FIRST_DAY + timedelta(n), code) for n in (-40, 0, 1, 34) for code in CODES
    ]
    daily_mart_keys += [(FIRST_DAY, None), (FIRST_DAY - timedelta(40), "FUEL")]
    tables = {
        "landing_lines": [
            {"line_id": 1, "folder": "a", "file_name": "notes", "line_text": ""}
        ],
        "raw_transactions": [rng.staged(row_id) for row_id in rng.ids(600)],
        "fact_history": [rng.fact(f"T{n}") for n in range(100, 1600)],
        "customer_feed": [rng.feed_record(row_id) for row_id in rng.ids(200)],
        "dim_customer": [
            rng.customer(key) for key in (*known_ids, *map(str, range(60)))
        ],
        "txn_reviews": [rng.review(row_id) for row_id in rng.ids(150)],
        "fx_rates": [rng.rate(row_id) for row_id in rng.ids(30)],
        "dim_category": [
            {"category_id": 9, "category_code": "FUEL", "category_name": 'a,"b"\r\nc'},
            {
                "category_id": -1,
                "category_code": "",
                "category_name": " ",
                "category_group": "",
            },
            {"category_id": 4, "category_code": "RENT", "category_group": "Home"},
        ],
        "prior_daily_mart": [
            rng.mart_day(3 * n, *key) for n, key in enumerate(daily_mart_keys)
        ],
        "prior_monthly_mart": [
            rng.mart_month(20 - month, month) for month in (2, 10, 12)
        ],
    }
    _write(output_dir, tables)


def _write(output_dir, tables):
    for name, rows in tables.items():
        table = make_arrow_table(EXTRACT_TABLES[name], rows)
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=200)


class _RandomRowGenerator(random.Random):
    def pick(self, pool):
        return pool[0] if self.random() < 1 / 3 else self.choice(pool)

    def ids(self, count):
        return self.sample(range(-100_000, 400_000), count)

    def day(self):
        return FIRST_DAY + timedelta(self.choice(DAY_OFFSETS))

    def moment(self):
        time_of_day = self.choice(
            ["00:00:00", "05:59:59.999999", "06:00:00", "23:59:59.999999"]
        )
        return datetime.fromisoformat(f"{self.day()} {time_of_day}")

    def dollars(self):
        if self.random() < 0.7:
            return Decimal(self.pick(USD_AMOUNTS))
        return Decimal(int(self.lognormvariate(10, 2.5))) / 100

    def texts(self):
        pools = {
            "account_id": ACCOUNTS,
            "customer_id": CUSTOMERS,
            "currency": CURRENCIES,
            "txn_type": TXN_TYPES,
            "merchant_name": MERCHANTS,
            "status": STATUSES,
            "channel": CHANNELS,
        }
        return {column: self.pick(pool) for column, pool in pools.items()}

    def staged(self, row_id):
        return self.texts() | {
            "id": row_id,
            "txn_id": self.pick(
                [self.choice(["", None]), *(f"T{n}" for n in range(200))]
            ),
            "txn_date": self.pick([str(self.day()), *DATES]),
            "amount": self.pick([str(self.dollars()), *AMOUNTS]),
            "merchant_category": self.pick(CODES),
            "loaded_at": self.moment(),
        }

    def fact(self, txn_id):
        return make_fact_row(
            self.day(),
            self.dollars(),
            txn_id=txn_id,
            category_code=self.pick(CODES),
            is_duplicate=self.random() < 0.1,
            created_at=self.moment(),
            **self.texts(),
        )

    def feed_record(self, row_id):
        return {
            "row_id": row_id,
            "customer_id": self.pick(CUSTOMERS),
            "email": self.pick([None, ""]),
            "country": self.pick(["Utopia", "", None]),
            "loaded_at": self.moment(),
        }

    def customer(self, customer_id):
        user = self.randrange(25)
        suffix = self.randrange(25)
        return {
            "customer_id": customer_id,
            "full_name": self.pick(NAMES),
            "email": self.choice(
                [f"{user}@x.example", f" {user}@X.example", "none", "", None]
            ),
            "phone": self.choice(
                [f"555-01{suffix:02d}", f"(555) 01{suffix:02d}", "555", None]
            ),
            "city": self.pick(["Elm", " ELM", "Oak", "", None]),
            "country": self.pick(["Erewhon", "Utopia", "", None]),
            "account_type": self.pick(["savings", "", None]),
            "created_at": self.moment(),
            "updated_at": self.moment(),
        }

    def review(self, review_id):
        return {
            "review_id": review_id,
            "txn_id": self.pick(["T100", None, *(f"T{n}" for n in range(95, 140))]),
            "is_fraud": self.choice([True, False, False, None]),
            "reviewed_at": self.moment(),
        }

    def rate(self, line_no):
        return {
            "line_no": line_no,
            "currency": self.choice(["GBP", "GBP", "USD", "", None]),
            "rate_to_usd": self.choice([1.27, 0.5, 0.002, 1.0]),
            "loaded_at": self.moment(),
        }

    def mart_day(self, row_id, day, category_code):
        amount_columns = ("total_amount_usd", "avg_txn_amount", "max_txn_amount")
        return {name: self.dollars() for name in amount_columns} | {
            "id": row_id,
            "spend_date": day,
            "category_code": category_code,
            "category_name": self.pick([" #Old ", "", None, 'a,"b"\r\nc']),
            "total_txns": self.randrange(5),
            "updated_at": self.moment(),
        }

    def mart_month(self, row_id, month):
        count_columns = ("total_txns", "total_customers", "credit_txns", "debit_txns")
        return {name: self.randrange(50) for name in count_columns} | {
            "id": row_id,
            "txn_year": 2023,
            "txn_month": month,
            "total_amount_usd": self.dollars(),
            "avg_daily_txns": Decimal("0.00"),
            "updated_at": self.moment(),
        }
