"""Ready-made jobs over a folder of landed tables.

Every job here is a function ``(spark, root) -> DataFrame`` that reads the
landed tables under ``root`` and returns its result. Jobs that own a table
(the findings table, the users and companies tables, the payment load)
write it under the session's shared work folder and return it read back.

Some jobs have a DuckDB statement over the same tables in ``plans/sql``;
it states the result independently and serves as a test oracle.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement that states what job ``name`` returns."""
    return resources.files("ledgerline.plans").joinpath("sql", f"{name}.sql").read_text("utf-8")


def findings_sql(name: str) -> str:
    """The DuckDB statement for the findings of job ``name`` without the
    run stamps (which no statement can predict)."""
    return resources.files("ledgerline.plans").joinpath("sql", "findings", f"{name}.sql").read_text("utf-8")


def reference_sql_names() -> list[str]:
    folder = resources.files("ledgerline.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
