"""Reference SQL queries that define the expected output of jobs, for use in tests.

Each query is DuckDB SQL over the tables of a data directory, registered as views by name. Queries
may reference the CTEs defined in `shared_selections.sql`.
"""

from importlib.resources import files


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs to a statement so that it can run on its own."""
    shared_ctes = (files("pixelmill") / "shared_selections.sql").read_text()
    return f"{shared_ctes}SELECT * FROM (\n{statement})"


def load_sql_statements() -> dict[str, str]:
    """Load all reference queries, including the shared CTEs, keyed by job name."""
    return {
        file.name.removesuffix(".sql"): with_shared_ctes(file.read_text())
        for package in ("plans", "streaming")
        for file in (files("pixelmill") / package / "sql").iterdir()
    }
