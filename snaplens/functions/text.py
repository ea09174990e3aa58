"""Column expressions for trimming, searching and normalising free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's built-in trim only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Ignore case, treat only \n as a line terminator, and make \b \s \d \w Unicode-aware.
SEARCH_FLAGS = "(?idU)"


def trim_whitespace(column: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(column, F.lit(WHITE_SPACE))


def trim_to_null(column: Column | str) -> Column:
    """Trim whitespace and convert empty strings to null."""
    return F.nullif(trim_whitespace(column), F.lit(""))


def found(column: Column | str, pattern: str) -> Column:
    """Return whether the value contains a case-insensitive match for `pattern`. Null input yields false."""
    return F.coalesce(F.rlike(column, F.lit(SEARCH_FLAGS + pattern)), F.lit(False))


def is_blank(column: Column | str) -> Column:
    """Return whether the value is null, empty or whitespace-only."""
    return ~found(column, r"\S")


def normal_form(text: Column | str) -> Column:
    """Lowercase the text, collapse each run of characters outside [a-z0-9] to one space, and trim the result."""
    return F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " "))
