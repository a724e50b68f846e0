"""Warehouse ETL jobs. Each reads tables or files and writes output tables."""
