"""User-actionable errors. The CLI prints these without a stack trace."""

from collections.abc import Iterable, Mapping


class MillraceError(Exception):
    """Base class for all Millrace errors."""


class InputError(MillraceError):
    """An input is missing, unreadable or does not have the expected structure."""


class MissingColumnsError(InputError):
    """A table is missing required columns."""

    def __init__(self, columns: Iterable[str]):
        self.columns = sorted(columns)
        super().__init__(f"missing required columns: {', '.join(self.columns)}")


class DuplicateKeyError(InputError):
    """A lookup table has duplicate join keys, which would cause join fan-out."""


class RefusedError(MillraceError):
    """A table failed table-level validation."""

    def __init__(self, violations: Mapping[str, int], bad_rows: int):
        self.violations = {
            rule: row_count for rule, row_count in violations.items() if row_count
        }
        self.bad_rows = bad_rows
        details = "; ".join(
            f"{rule} ({row_count} rows)" for rule, row_count in self.violations.items()
        )
        super().__init__(f"table refused, {bad_rows} bad rows: {details}")


class RoundTripError(MillraceError):
    """The data read back from an output does not match the data written."""
