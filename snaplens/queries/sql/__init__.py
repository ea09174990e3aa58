"""Plain DuckDB statements of what the queries return, one file per query.

They are written for clarity rather than speed, with joins and windows where the queries use other means, so the
tests can check each against the other. `_terms.sql` defines the relations that they share.
"""

from importlib.resources import files


def with_shared_ctes(query: str) -> str:
    """A complete statement from a query that uses the shared relations."""
    return f"{files(__name__).joinpath('_terms.sql').read_text('utf-8')}SELECT * FROM (\n{query})"


def get_sql_statements() -> dict[str, str]:
    """The complete statement of each query that has one. The input tables are expected as views under their names."""
    queries = {
        file.name.removesuffix(".sql"): file
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }
    return {
        name: with_shared_ctes(queries[name].read_text("utf-8"))
        for name in sorted(queries.keys() - {"_terms"})
    }
