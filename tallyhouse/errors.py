"""Exceptions that abort a job."""


class TallyhouseError(Exception):
    """Base class for all errors explicitly raised by this library."""


class ConstraintViolation(TallyhouseError):
    """New data violates a table's constraints and was not published."""


class ColumnLengthViolation(ConstraintViolation):
    """A strict write found `rows` records that exceed the maximum length in `columns`."""

    def __init__(self, table: str, rows: int, columns: list[str]):
        super().__init__(
            f"{table}: {rows} rows have too long a value in {', '.join(columns)}"
        )
        self.rows = rows
        self.columns = columns


class GateFailure(TallyhouseError):
    """A job left a table empty or did not finish, so downstream jobs must not run."""
