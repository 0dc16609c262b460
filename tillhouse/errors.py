"""Errors that callers are expected to handle."""

from pyspark.errors import ArithmeticException


class BatchRejectedError(ValueError):
    """Raised when a source or its rows fail validation. The quarantine, dimension and fact tables are unchanged."""


# Load failures caused by the data rather than the cluster: a rejected batch, or numeric overflow in totals.
DATA_ERRORS = (BatchRejectedError, ArithmeticException)
