"""Named jobs. Each takes ``(spark, data_dir)``, reads the tables it needs from that folder
and returns its result as a DataFrame. Jobs that publish tables also take an output folder;
when it is omitted they write under the session's shared checkpoint folder."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The plain-SQL statement of what job ``name`` returns, kept beside the job's code.

    It reads tables registered under their own names and is used to test the Spark plan.
    """
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
