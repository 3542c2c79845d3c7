"""Named jobs over a folder of stored tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from that
folder and returns the job's result as a DataFrame. Jobs that write (lake
loads, archives, exports) write under a fresh folder inside the session's
shared checkpoint folder and return what they wrote, read back.

``reference_sql(name)`` returns an independent SQL statement of a job's
result, written for DuckDB over the same tables registered as views; the
test suite compares each job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text stored as ``sql/<name>.sql`` beside the jobs."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
