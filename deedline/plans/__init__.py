"""Jobs: each public function takes ``(spark, root)``, reads the tables of the store
folder ``root`` and returns a lazy DataFrame.

Some jobs carry a DuckDB statement of the same result over the same tables (a file
``<job>.sql`` beside this package's modules); the tests run both and compare them.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str | None:
    """The SQL statement that states the result of job ``name``, or ``None``."""
    f = resources.files(__name__).joinpath(f"{name}.sql")
    return f.read_text() if f.is_file() else None


def result_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
