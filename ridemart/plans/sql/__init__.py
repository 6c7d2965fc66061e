"""Independent reference implementations of the named queries in plain DuckDB SQL.

``NAME.sql`` corresponds to the query of that name and expects the dataset's tables as views. It may
use the CTEs in ``records_and_trips.sql``. The tests compare each query with its reference SQL.
"""

from importlib.resources import files


def build_statements() -> dict[str, str]:
    """Return the complete SQL statement for each query that has one, keyed by query name."""
    sql_by_name = {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    }
    shared_ctes = sql_by_name.pop("records_and_trips")
    return {
        name: f"{shared_ctes}SELECT * FROM (\n{sql_by_name[name]})"
        for name in sorted(sql_by_name)
    }
