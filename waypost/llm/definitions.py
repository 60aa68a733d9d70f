"""Reference SQL queries, in DuckDB's dialect, for some of the jobs in `waypost.llm.jobs`."""

from importlib.resources import files


def sql_definition(name: str) -> str:
    """Return the job's reference SQL, which is written for clarity rather than scale."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
