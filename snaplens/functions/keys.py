"""Derived key and build year columns for listed systems.

Key columns are chosen per edition from its `has_<column>` flags, never per row, so a listing with a null ID does not
fall back to its name.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from snaplens.functions.numbers import parse_integer

# Columns whose `has_` flags are required by `derived_columns`. key_name is whichever column holds the system name.
KEY_SOURCES = (
    "system_id",
    "key_name",
    "site_id",
    "processor_technology",
    "processor_generation",
    "processor",
)


def _clean_id(column: str) -> str:
    return (
        f"if(endswith({column}, '.0'), left({column}, length({column}) - 2), {column})"
    )


_KEY_KIND = """CASE
    WHEN has_system_id THEN 'system_id'
    WHEN has_key_name AND has_site_id THEN 'name_site'
    WHEN has_key_name THEN 'name'
    ELSE 'row' END"""

_CPU_TEXT = """CASE
    WHEN has_processor_technology THEN processor_technology
    WHEN has_processor_generation THEN processor_generation
    WHEN has_processor THEN processor END"""


def clean_id(column: str) -> Column:
    """Strip the trailing '.0' from IDs that the source file formatted as floats."""
    return F.expr(_clean_id(column))


def system_key(
    value_fmt: str = "{}", flag_fmt: str = "has_{}", row_id: str = "row_id"
) -> str:
    """Build SQL for server_key. `value_fmt` and `flag_fmt` are SQL templates for a column's value and presence flag."""
    has = flag_fmt.format
    name = f"coalesce({value_fmt.format('key_name')}, 'nan')"
    system, site = (
        f"coalesce({_clean_id(value_fmt.format(column))}, 'nan')"
        for column in ("system_id", "site_id")
    )
    return f"""CASE
        WHEN {has("system_id")} THEN {system}
        WHEN {has("key_name")} AND {has("site_id")} THEN {name} || '::' || {site}
        WHEN {has("key_name")} THEN {name}
        ELSE string({row_id}) END"""


def derived_columns() -> dict[str, Column]:
    """Return expressions for key_kind, server_key, build_year and cpu_text. Requires the `KEY_SOURCES` flags."""
    return {
        "key_kind": F.expr(_KEY_KIND),
        "server_key": F.expr(system_key()),
        "build_year": parse_integer("year_built"),
        "cpu_text": F.expr(_CPU_TEXT),
    }
