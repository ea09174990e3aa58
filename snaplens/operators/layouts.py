"""Map decoded files with differing columns to a common schema. The input is always blocks; see `sources.raw_files`."""

import hashlib
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplens.functions.detection import mentions_amd, mentions_amd_gpu
from snaplens.functions.file_names import edition_key, list_label
from snaplens.functions.headers import (
    ALL_ROLES,
    BROAD_SEARCH_TOKENS,
    GPU_SEARCH_TOKENS,
    OPTIONAL_ROLES,
    ROLES,
    HeaderMatcher,
    gpu_search_indices,
    header_forms,
    find_header_index,
)
from snaplens.functions.keys import KEY_SOURCES, derived_columns
from snaplens.operators.editions import EDITION_ORDER
from snaplens.operators.ordered import number_rows
from snaplens.sources.raw_files import get_file_headers, file_rows
from snaplens.sources.tables import CELL_COLUMNS

HeaderOverrides = Mapping[str, str] | None

# The columns added by `with_role_indices`, and a hash of the header matchers used to detect stale stored indices.
ROLE_INDEX_COLUMNS = (*[f"{role}_at" for role in ALL_ROLES], "gpu_places")
PLACES_VERSION = hashlib.sha256(
    repr((ALL_ROLES, GPU_SEARCH_TOKENS)).encode()
).hexdigest()


def bind_roles(blocks: DataFrame, overrides: HeaderOverrides = None) -> DataFrame:
    """Add `<role>_at` for each of the `ROLES`: the index of the matching column, or null.

    `overrides` maps a role to an exact header and takes precedence in files that have that header.
    """
    indices = {role: find_header_index(*matchers) for role, matchers in ROLES.items()}
    for role, header in (overrides or {}).items():
        if role not in ROLES:
            raise ValueError(f"Unknown role {role!r}; choose from {', '.join(ROLES)}")
        override_index = (
            F.nullif(F.array_position("header", header), F.lit(0)).cast("int") - 1
        )
        indices[role] = F.coalesce(override_index, indices[role])
    normalized = blocks.withColumn("header_forms", header_forms("header"))
    return normalized.withColumns(
        {f"{role}_at": index for role, index in indices.items()}
    )


def bound_roles(roles: Iterable[str] = ROLES) -> Column:
    """Return the names of the roles that `bind_roles` matched to a column."""
    names_sql = ", ".join(f"if({role}_at IS NULL, NULL, '{role}')" for role in roles)
    return F.expr(f"array_compact(array({names_sql}))")


def header_bindings(blocks: DataFrame, overrides: HeaderOverrides = None) -> DataFrame:
    """Return the matching header and its index for each file and role; both are null if there is no match."""
    entries_sql = ", ".join(f"'{role}', {role}_at" for role in ROLES)
    indexed = bind_roles(get_file_headers(blocks), overrides)
    roles = indexed.selectExpr(
        "*", f"explode(map({entries_sql})) AS (role_name, column_no)"
    )
    return roles.selectExpr(
        "file_id", "role_name", "get(header, column_no) AS header", "column_no"
    )


def harmonize(blocks: DataFrame, overrides: HeaderOverrides = None) -> DataFrame:
    """Return the rows of all files with one column per role and keys derived from each file's available roles.

    `header`, `cells` and the `<role>_at` columns are preserved; `unbound` lists the indices of unmapped columns.
    """
    return _extract_role_columns(bind_roles(blocks, overrides))


def _extract_role_columns(indexed_blocks: DataFrame) -> DataFrame:
    bound_indices_sql = ", ".join(f"{role}_at" for role in ROLES if role != "key_name")
    layout = indexed_blocks.withColumns(
        {
            "list_edition": edition_key("source_csv"),
            "source_list": list_label("source_csv"),
            "unbound": F.expr(
                f"array_except(sequence(0, size(header) - 1), array({bound_indices_sql}))"
            ),
        }
    )
    rows = file_rows(layout).selectExpr(
        "*",
        "row_no AS row_id",
        *[f"get(cells, {role}_at) AS {role}" for role in ROLES],
        *[f"{role}_at IS NOT NULL AS has_{role}" for role in KEY_SOURCES],
    )
    return rows.withColumns(derived_columns()).drop(
        *[f"has_{role}" for role in KEY_SOURCES]
    )


def with_role_indices(files: DataFrame) -> DataFrame:
    """Derive the `ROLE_INDEX_COLUMNS` from `header`, unless they are already present.

    Matching headers costs more than reading a short file, so frequently read blocks should be stored with the indices.
    """
    if set(ROLE_INDEX_COLUMNS) <= set(files.columns):
        return files
    optional_indices = {
        f"{role}_at": find_header_index(*matchers)
        for role, matchers in OPTIONAL_ROLES.items()
    }
    return (
        bind_roles(files)
        .withColumns(optional_indices | {"gpu_places": gpu_search_indices()})
        .drop("header_forms")
    )


def with_present_columns(files: DataFrame) -> DataFrame:
    """Add present_columns, the roles found in each file's `header`."""
    return with_role_indices(files).select(
        *files.columns, bound_roles(ALL_ROLES).alias("present_columns")
    )


def blocks_to_listings(blocks: DataFrame, *scope: str) -> DataFrame:
    """Convert blocks to keyed listings, preserving the raw `header` and `cells` so no source data is lost."""
    return _extract_role_columns(with_role_indices(blocks)).select(
        *(
            *scope,
            "source_csv",
            "row_id",
            "key_kind",
            "server_key",
            "build_year",
            "cpu_text",
            "header",
            "cells",
        ),
        *[F.expr(f"get(cells, {column}_at) AS {column}") for column in CELL_COLUMNS],
        mentions_amd_gpu(
            [F.expr("transform(gpu_places, place -> cells[place])")]
        ).alias("mentions_gpu"),
    )


def unbound_cells() -> Column:
    """Return a harmonized row's unmapped cells as an array of (column_no, header, cell) structs."""
    return F.expr(
        "transform(unbound, i -> struct(i AS column_no, header[i] AS header, cells[i] AS cell))"
    )


def filter_amd_mentions(blocks: DataFrame) -> DataFrame:
    """Return rows that mention AMD or an AMD GPU in any descriptive column of their file."""
    index_columns = {
        tokens: f"search_{index}" for index, tokens in enumerate(BROAD_SEARCH_TOKENS)
    }
    indexed_blocks = blocks.withColumn(
        "header_forms", header_forms("header")
    ).withColumns(
        {
            column: find_header_index(HeaderMatcher(tokens))
            for tokens, column in index_columns.items()
        }
    )
    cells = {
        tokens: F.expr(f"get(cells, {column})")
        for tokens, column in index_columns.items()
    }
    amd_text = mentions_amd(list(cells.values())).alias("amd_text")
    amd_gpu = mentions_amd_gpu([cells[tokens] for tokens in GPU_SEARCH_TOKENS]).alias(
        "amd_gpu"
    )
    return (
        file_rows(indexed_blocks)
        .select("file_id", "row_no", amd_text, amd_gpu)
        .where("amd_text OR amd_gpu")
    )


def detect_header_drift(blocks: DataFrame) -> DataFrame:
    """Return the normalized headers added or removed between consecutive files of a feed."""
    headers = get_file_headers(blocks).select(
        "feed_id",
        "source_csv",
        edition_key("source_csv").alias("list_edition"),
        header_forms("header").alias("forms"),
    )
    files = number_rows(headers, ["feed_id"], EDITION_ORDER)
    previous = files.selectExpr(
        "feed_id",
        "place + 1 AS place",
        "source_csv AS previous_source_csv",
        "forms AS previous_forms",
    )
    changes_sql = "map('added', array_except(forms, previous_forms), 'removed', array_except(previous_forms, forms))"
    return (
        files.join(previous, ["feed_id", "place"])
        .selectExpr("*", f"explode({changes_sql}) AS (drift, changed)")
        .selectExpr(
            "feed_id",
            "previous_source_csv",
            "source_csv AS current_source_csv",
            "explode(changed) AS header_form",
            "drift",
        )
    )
