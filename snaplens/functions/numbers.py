"""Parse numbers from string columns. Malformed values become null and never fail the job."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_PADDING = r"\p{IsWhite_Space}*+"


def _decimal_pattern(digits: str) -> str:
    return rf"(?:{digits}(?:\.(?:{digits})?)?|\.{digits})(?:[eE][+-]?{digits})?"


# Validate the format before casting, since Spark's cast also accepts '1d' and '0x1p3'.
_NUMBER_PATTERN = rf"\A{_PADDING}([+-]?{_decimal_pattern('[0-9]++')}){_PADDING}\z"
_NUMERIC_ONLY_PATTERN = rf"(?i)\A{_PADDING}[+-]?(?:{_decimal_pattern('[0-9]++(?:_[0-9]++)*+')}|inf|infinity|nan){_PADDING}\z"


def _parse_number(
    column: Column | str, fast_path_pattern: str, is_valid: Callable[[Column], Column]
) -> Column:
    """Parse a double that satisfies `is_valid`. Most values match `fast_path_pattern` and skip further validation."""
    text = F.col(column) if isinstance(column, str) else column
    value = F.get(F.regexp_extract_all(text, F.lit(_NUMBER_PATTERN)), 0).cast("double")
    return F.when(
        F.rlike(text, F.lit(rf"\A{fast_path_pattern}\z")), text.cast("double")
    ).when(is_valid(value), value)


def number(column: Column | str) -> Column:
    """Parse the trimmed value as a finite double, or return null. Only ASCII digits are accepted."""
    return _parse_number(
        column, r"[0-9]{1,18}+(?:\.[0-9]*+)?", lambda value: F.abs(value) < math.inf
    )


def parse_positive_number(column: Column | str) -> Column:
    """Parse the value as a finite double greater than zero, or return null."""
    return _parse_number(
        column,
        r"[1-9][0-9]{0,17}+(?:\.[0-9]*+)?",
        lambda value: (value > 0) & (value < math.inf),
    )


def parse_integer(column: Column | str) -> Column:
    """Parse a whole number within the int range, or return null. Accepts '2024.0' but not '2024.5'."""
    return _parse_number(
        column, r"[0-9]++(?:\.0)?", lambda value: F.rint(value) == value
    ).try_cast("int")


def is_numeric_only(column: Column | str) -> Column:
    """Return whether the value is purely numeric, such as a core count misplaced in the accelerator column."""
    return F.coalesce(
        F.rlike(F.replace(column, F.lit(",")), F.lit(_NUMERIC_ONLY_PATTERN)),
        F.lit(False),
    )
