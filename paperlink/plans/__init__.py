"""Named jobs. Each takes ``(spark, tables_dir)`` — the folder holding the ``*.parquet``
tables — and returns a DataFrame; jobs that keep results write them under the session's
shared folder (see ``paperlink.session``) and return what they wrote, read back.

``reference_sql(name)`` returns the DuckDB SQL, kept beside the jobs as ``<name>.sql``, that
states independently what a job returns; the test suite compares the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).joinpath("sql").iterdir() if p.name.endswith(".sql")
    )
