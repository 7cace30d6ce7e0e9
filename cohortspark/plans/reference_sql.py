"""Reference SQL for the jobs, written independently in standard SQL.

Each ``sql/<job>.sql`` file states, over the extract's tables registered under
their own names, what the job of that name returns with its standard
parameters. The tests run them in DuckDB and compare the results with the
Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    """Jobs that have a reference query."""
    folder = resources.files("cohortspark.plans") / "sql"
    names = sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
    return names + ["contact_list"]


def reference_sql(name: str) -> str:
    """The reference query of one job (streaming jobs: their final table)."""
    if name == "contact_list":
        # The contact list is the two line lists side by side.
        return f"({reference_sql('new_art_line_list')})\nUNION ALL\n({reference_sql('missed_pickup_line_list')})"
    return (resources.files("cohortspark.plans") / "sql" / f"{name}.sql").read_text()
