"""Schemas and keys for all input files and stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

MONEY_TYPE = "decimal(15,2)"
TOTAL_TYPE = "decimal(25,2)"
PERCENT_TYPE = "decimal(5,2)"


@dataclass(frozen=True)
class FileSpec:
    """Schema of an input CSV file: required columns and their maximum lengths."""

    name: str
    columns: tuple[str, ...]
    widths: Mapping[str, int]


@dataclass(frozen=True)
class TableSpec:
    """Schema, key constraints and partitioning of a stored table.

    As in SQL, a primary key is unique and non-null. A unique key is enforced only for rows
    where all key columns are non-null, unless `nulls_match` is set.
    """

    layer: str
    name: str
    types: Mapping[str, str]
    primary_key: tuple[str, ...] = ()
    unique_key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    nulls_match: bool = False

    @property
    def qualified_name(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def keys(self) -> list[tuple[str, ...]]:
        return [key for key in (self.primary_key, self.unique_key) if key]

    @property
    def widths(self) -> dict[str, int]:
        """Maximum length of each string column, enforced by strict writes."""
        string_cols = (
            column for column, dtype in self.types.items() if dtype == "string"
        )
        return {
            column: COLUMN_WIDTHS[column]
            for column in string_cols
            if column in COLUMN_WIDTHS
        }

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    def types_without(self, *columns: str) -> dict[str, str]:
        return {
            column: dtype
            for column, dtype in self.types.items()
            if column not in columns
        }

    def variant(self, name: str, **overrides) -> TableSpec:
        """Return a copy of this spec with a new name and the given field overrides."""
        return replace(self, name=name, **overrides)


# Maximum length of each input column, in characters.
TRANSACTION_WIDTHS = {
    "txn_id": 50,
    "account_id": 50,
    "customer_id": 50,
    "txn_date": 30,
    "amount": 20,
    "currency": 10,
    "txn_type": 20,
    "merchant_name": 100,
    "merchant_category": 50,
    "status": 20,
    "channel": 20,
}
CUSTOMER_WIDTHS = {
    "customer_id": 50,
    "full_name": 100,
    "email": 100,
    "phone": 20,
    "city": 50,
    "country": 50,
    "account_type": 30,
}
COLUMN_WIDTHS = {
    **TRANSACTION_WIDTHS,
    **CUSTOMER_WIDTHS,
    "txn_weekday": 15,
    "category_code": 50,
    "category_name": 100,
    "category_group": 50,
}

TRANSACTION_COLUMNS = tuple(TRANSACTION_WIDTHS)
CUSTOMER_COLUMNS = tuple(CUSTOMER_WIDTHS)
CUSTOMER_ATTRIBUTES = CUSTOMER_COLUMNS[1:]

TRANSACTIONS_FILE = FileSpec(
    "transactions.csv", TRANSACTION_COLUMNS, TRANSACTION_WIDTHS
)
CUSTOMERS_FILE = FileSpec("customers.csv", CUSTOMER_COLUMNS, CUSTOMER_WIDTHS)
RATES_FILE = FileSpec("fx_rates.csv", ("currency", "rate_to_usd"), {})
DELIVERY_FILES = (TRANSACTIONS_FILE, CUSTOMERS_FILE, RATES_FILE)

RAW_TRANSACTIONS = TableSpec(
    "staging",
    "raw_transactions",
    {
        "id": "bigint",
        **dict.fromkeys(TRANSACTION_COLUMNS, "string"),
        "loaded_at": "timestamp_ntz",
    },
    primary_key=("id",),
)

REJECTED_TRANSACTIONS = RAW_TRANSACTIONS.variant(
    "rejected_transactions", types={**RAW_TRANSACTIONS.types, "reason": "string"}
)

CUSTOMER_FEED = TableSpec(
    "staging",
    "customer_feed",
    {
        "row_id": "bigint",
        **dict.fromkeys(CUSTOMER_COLUMNS, "string"),
        "loaded_at": "timestamp_ntz",
    },
    primary_key=("row_id",),
)

RATE_HISTORY = TableSpec(
    "staging",
    "fx_rates",
    {
        "line_no": "bigint",
        "currency": "string",
        "rate_to_usd": "double",
        "loaded_at": "timestamp_ntz",
    },
    primary_key=("line_no",),
)

CURRENT_RATES = TableSpec(
    "staging", "current_rates", {"currency": "string", "rate_to_usd": "double"}
)

STAGED_DELIVERIES = TableSpec(
    "staging",
    "staged_deliveries",
    {
        "folder": "string",
        "digest": "bigint",
        "first_id": "bigint",
        "staged_rows": "bigint",
    },
)

DELIVERY_LEDGER = TableSpec(
    "warehouse",
    "delivery_ledger",
    STAGED_DELIVERIES.types_without("first_id")
    | {"load": "string", "applied_at": "timestamp_ntz"},
)

LANDING_LINES = TableSpec(
    "staging",
    "landing_lines",
    {
        "line_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "line_text": "string",
    },
    primary_key=("line_id",),
)

DIM_CUSTOMER = TableSpec(
    "warehouse",
    "dim_customer",
    {
        **dict.fromkeys(CUSTOMER_COLUMNS, "string"),
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
    primary_key=("customer_id",),
)

# Write schema of the customer dimension. Adds two columns read only by the streaming job: the feed
# row that supplied the attributes, and whether the customer originated from the feed.
TRACKED_CUSTOMERS = DIM_CUSTOMER.variant(
    DIM_CUSTOMER.name,
    types={**DIM_CUSTOMER.types, "row_id": "bigint", "from_feed": "boolean"},
)

CUSTOMER_HISTORY = TableSpec(
    "warehouse",
    "customer_history",
    {
        **dict.fromkeys(CUSTOMER_COLUMNS, "string"),
        "version_no": "int",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
    },
    primary_key=("customer_id", "version_no"),
)

DIM_CATEGORY = TableSpec(
    "warehouse",
    "dim_category",
    {
        "category_id": "bigint",
        "category_code": "string",
        "category_name": "string",
        "category_group": "string",
    },
    primary_key=("category_id",),
    unique_key=("category_code",),
)

FACT_TRANSACTIONS = TableSpec(
    "warehouse",
    "fact_transactions",
    {
        "txn_id": "string",
        "account_id": "string",
        "customer_id": "string",
        "txn_date": "date",
        "txn_year": "int",
        "txn_month": "int",
        "txn_day": "int",
        "txn_weekday": "string",
        "amount_original": MONEY_TYPE,
        "currency": "string",
        "amount_usd": MONEY_TYPE,
        "txn_type": "string",
        "merchant_name": "string",
        "category_code": "string",
        "status": "string",
        "channel": "string",
        "is_large_txn": "boolean",
        "is_duplicate": "boolean",
        "created_at": "timestamp_ntz",
    },
    primary_key=("txn_id",),
    partition_by=("txn_year", "txn_month"),
)

TXN_REVIEWS = TableSpec(
    "warehouse",
    "txn_reviews",
    {
        "review_id": "bigint",
        "txn_id": "string",
        "is_fraud": "boolean",
        "reviewed_at": "timestamp_ntz",
    },
    primary_key=("review_id",),
)

DAILY_MART = TableSpec(
    "mart",
    "daily_spend_by_category",
    {
        "id": "bigint",
        "spend_date": "date",
        "category_code": "string",
        "category_name": "string",
        "total_txns": "bigint",
        "total_amount_usd": TOTAL_TYPE,
        "avg_txn_amount": MONEY_TYPE,
        "max_txn_amount": MONEY_TYPE,
        "updated_at": "timestamp_ntz",
    },
    primary_key=("id",),
    unique_key=("spend_date", "category_code"),
    nulls_match=True,
)

MONTHLY_MART = TableSpec(
    "mart",
    "monthly_txn_volume",
    {
        "id": "bigint",
        "txn_year": "int",
        "txn_month": "int",
        "total_txns": "bigint",
        "total_amount_usd": TOTAL_TYPE,
        "avg_daily_txns": "decimal(10,2)",
        "total_customers": "bigint",
        "credit_txns": "bigint",
        "debit_txns": "bigint",
        "updated_at": "timestamp_ntz",
    },
    primary_key=("id",),
    unique_key=("txn_year", "txn_month"),
)

CURRENCY_REPORT = TableSpec(
    "mart",
    "currency_breakdown",
    {
        "place": "int",
        "currency": "string",
        **dict.fromkeys(("n", "large", "duplicates"), "bigint"),
    },
)

CORE_TABLES = (
    RAW_TRANSACTIONS,
    DIM_CUSTOMER,
    DIM_CATEGORY,
    FACT_TRANSACTIONS,
    DAILY_MART,
    MONTHLY_MART,
)
