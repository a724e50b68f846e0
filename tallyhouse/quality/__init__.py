"""Data quality: reconciliation, profiling, referential integrity checks and audit sampling."""
