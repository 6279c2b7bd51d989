"""Exceptions with actionable messages for operators."""


class BillingError(Exception):
    """Base class for this library's exceptions."""


class MissingColumnsError(BillingError):
    """An input is missing required columns."""

    def __init__(self, source: str, columns: list[str]):
        super().__init__(f"{source} lacks required columns: {', '.join(columns)}")
        self.columns = columns


class MissingInputError(BillingError):
    """A required table or file does not exist."""


class StageOrderError(BillingError):
    """A sequence of billing stages produces a column twice or reads it before it is produced."""


class FindingsError(BillingError):
    """A strict validation check found violations that must be fixed before continuing."""


class UnfinishedCloseError(BillingError):
    """A previous close stopped before writing all of its outputs and must be rerun."""
