"""End-to-end jobs over a data folder holding the account tables as Parquet.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Where a job's result can be stated
in plain SQL, the statement is kept beside it in ``plans/sql/<job>.sql`` (DuckDB dialect, over
views named after the tables) and the tests compare the two.
"""

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def stated_sql(name: str) -> str:
    """The SQL statement that states what job ``name`` returns."""
    return (SQL_DIR / f"{name}.sql").read_text()


def stated_sql_names() -> list[str]:
    """Names of the jobs whose result has a SQL statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
