"""Jobs and named queries composed from the operators.

Query functions take ``(spark, data_dir)``: ``data_dir`` is a folder holding
one Parquet file per source table (``customer_records.parquet`` and so on).
Where a query's result can be stated in SQL, an equivalent DuckDB query
lives beside it in ``plans/sql/<query>.sql`` and the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def result_sql(name: str) -> str:
    """The DuckDB SQL that states what query ``name`` returns."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def result_sql_names() -> list[str]:
    """Names of all queries with a SQL statement of their result."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
