"""Ready-to-run jobs over a folder of Parquet tables.

Each job is a function ``(spark, data_dir) -> DataFrame``.  Some jobs have a
reference SQL statement beside their code (``<name>.sql`` in this folder),
written for DuckDB over the same tables registered as views under their table
names; the test suite compares the job's result with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference SQL statement ``<name>.sql`` in this folder."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
