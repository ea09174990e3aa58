"""Exceptions that callers can handle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of files listed in an error message. The total count is appended when the limit is reached.
_MAX_REPORTED_FILES = 10_000


class MissingInputError(RuntimeError):
    """Raised when a job has no input data or its upstream phase has not published yet."""


class MissingColumnError(ValueError):
    """Raised when input files are missing a required column."""


class StaleInputError(RuntimeError):
    """Raised when a job's stored inputs were built from different versions of the data."""


class DamagedStoreError(StaleInputError):
    """Raised when the rows in a store do not match its log."""


def format_file_list(files: DataFrame) -> str:
    """Format files for an error message, joining each row's columns with '/'. Return '' if there are no rows."""
    names = [
        name
        for (name,) in files.select(F.concat_ws("/", *files.columns))
        .orderBy(1)
        .take(_MAX_REPORTED_FILES)
    ]
    return ", ".join(names) + (
        f" ({files.count()} in all)" if len(names) == _MAX_REPORTED_FILES else ""
    )
