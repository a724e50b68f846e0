"""Builders for small test tables and files. All names, addresses and numbers are synthetic."""

from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import count

import pyarrow as pa

from tallyhouse import schemas

RUN_TIME = datetime(2025, 3, 1, 6)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    schemas.MONEY_TYPE: pa.decimal128(15, 2),
    schemas.TOTAL_TYPE: pa.decimal128(25, 2),
}
_id_counter = count(1)


def make_arrow_table(spec, rows):
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in spec.types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(spark, spec, rows):
    """Build a DataFrame with the table's schema from dicts; omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.ddl)


def make_staged_row(row_id, txn_id, amount="1.00", txn_date="2024-01-01", **values):
    defaults = {
        "currency": "USD",
        "status": "success",
        "txn_type": "debit",
        "loaded_at": RUN_TIME,
    }
    return (
        {"id": row_id, "txn_id": txn_id, "amount": amount, "txn_date": txn_date}
        | defaults
        | values
    )


def staged(spark, *rows):
    return make_dataframe(spark, schemas.RAW_TRANSACTIONS, rows)


def make_fact_row(day="2024-01-01", usd="10.00", **values):
    """Build a fact row for a successful USD debit; `values` overrides the defaults."""
    day = date.fromisoformat(day) if isinstance(day, str) else day
    return {
        "txn_id": f"T{next(_id_counter):07d}",
        "account_id": "A1",
        "customer_id": "C1",
        "txn_date": day,
        "txn_year": day.year,
        "txn_month": day.month,
        "txn_day": day.day,
        "txn_weekday": day.strftime("%A"),
        "amount_original": Decimal(usd),
        "currency": "USD",
        "amount_usd": Decimal(usd),
        "txn_type": "debit",
        "merchant_name": "Shop",
        "category_code": "FUEL",
        "status": "success",
        "channel": "web",
        "is_large_txn": Decimal(usd) > 1000,
        "is_duplicate": False,
        "created_at": datetime.combine(day + timedelta(1), time(7)),
    } | values


def make_fact_df(spark, rows):
    return make_dataframe(spark, schemas.FACT_TRANSACTIONS, rows)


def make_rates_df(spark, **rates_by_currency):
    rows = (
        {"currency": code, "rate_to_usd": rate}
        for code, rate in rates_by_currency.items()
    )
    return make_dataframe(spark, schemas.CURRENT_RATES, rows)


def to_sorted_tuples(df, *columns):
    """Collect the rows as sorted tuples, converting dates, timestamps and decimals to strings."""

    def normalize(value):
        return str(value) if isinstance(value, (date, Decimal)) else value

    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(map(normalize, row)) for row in selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


TRANSACTION_HEADER = ",".join(schemas.TRANSACTION_COLUMNS)
CUSTOMER_HEADER = ",".join(schemas.CUSTOMER_COLUMNS)
VALID_DELIVERY = {
    "transactions": [
        TRANSACTION_HEADER,
        "T1,A1,C1,2024-01-01,5,USD,debit,Shop,FUEL,success,pos",
    ],
    "customers": [
        CUSTOMER_HEADER,
        "C1,Ada Quill,ada@mail.example,555,Elm,Utopia,savings",
    ],
    "fx_rates": ["currency,rate_to_usd", "USD,1.0"],
}


def write_delivery(landing_dir, folder, **files):
    """Write a delivery's CSV files. Omitted files get valid defaults; pass None to skip a file."""
    (landing_dir / folder).mkdir(parents=True, exist_ok=True)
    for name, lines in (VALID_DELIVERY | files).items():
        if lines is not None:
            text = "".join(f"{line}\n" for line in lines)
            (landing_dir / folder / f"{name}.csv").write_bytes(text.encode())
