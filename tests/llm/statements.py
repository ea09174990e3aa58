"""Helper for running the reference SQL of the corpus queries."""

from tests.comparing import connect


def query_duckdb(data_dir: str, statement: str) -> list[tuple]:
    """Run the statement in DuckDB against the tables in `data_dir` and return all rows."""
    with connect(data_dir) as connection:
        return connection.sql(statement).fetchall()
