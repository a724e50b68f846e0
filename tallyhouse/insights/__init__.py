"""Business reports on categories, customers and accounts, built from the fact table."""
