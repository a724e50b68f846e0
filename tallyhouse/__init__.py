"""A Spark data warehouse for bank transactions, from raw CSV files to marts and alerts."""

__version__ = "0.1.0"
