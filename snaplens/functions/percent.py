"""Format report percentages as whole numbers, using half-even rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _rounded_percent_sql(numerator: str, denominator: str) -> str:
    return f"bigint(rint({numerator} / {denominator} * 100)) || '%'"


def growth_label(current: str, previous: str) -> Column:
    """Format the change between two count columns: e.g. '+12%', '0%' if equal, 'new' from zero, null if undefined.

    The sign is determined before rounding, so a very small decrease is formatted as '-0%'.
    """
    change_sql = _rounded_percent_sql(f"abs({current} - {previous})", previous)
    return F.expr(f"""CASE
        WHEN {previous} = 0 THEN if({current} = 0, NULL, 'new')
        WHEN {current} = {previous} THEN '0%'
        ELSE if({current} > {previous}, '+', '-') || {change_sql} END""")


def share_label(numerator: str, denominator: str) -> Column:
    """Format the ratio of two count columns as a percentage, e.g. '38%'. Return '0%' unless both are positive."""
    return F.expr(
        f"if({numerator} > 0 AND {denominator} > 0, {_rounded_percent_sql(numerator, denominator)}, '0%')"
    )
