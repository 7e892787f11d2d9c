"""Predefined queries: each takes a SparkSession and a data directory, and returns a DataFrame.

Each query runs one of the library's jobs with preset parameters. Jobs that write tables get a new
warehouse under the session's shared directory. If a query can be expressed in plain SQL,
``sql/NAME.sql`` contains the DuckDB equivalent, and the tests check that the results match.
"""

from importlib import resources

_SQL_FOLDER = resources.files(__name__) / "sql"

# Shared CTEs that any SQL file can reference. Each is defined by a file in ``sql/shared``.
_SHARED_TABLES = ("current_records", "valid_updates", "folded_names")


def has_equivalent_sql(name: str) -> bool:
    """Return whether the named query has an equivalent SQL file."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def get_equivalent_sql(name: str) -> str:
    """Return the named query's equivalent SQL over the input tables, including any shared CTEs."""
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    for table in reversed(_SHARED_TABLES):
        if table in sql:
            cte_sql = (_SQL_FOLDER / "shared" / f"{table}.sql").read_text(
                encoding="utf-8"
            )
            sql = f"WITH {table} AS (\n{cte_sql})\nSELECT * FROM (\n{sql})\n"
    return sql
