"""Reference SQL queries, in the DuckDB dialect, that define each job's expected output.

Each ``sql/NAME.sql`` file in a job package is written for clarity rather than scale, and the tests
compare the job of the same name against it. A ``-- uses: a, b`` directive makes other queries
available as CTEs. With ``a with b as t``, query ``a`` reads the result of ``b`` in place of the
input table ``t``.
"""

import re
from functools import cache
from importlib.resources import files

_SQL_PACKAGES = ("waypost.jobs", "waypost.streaming")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for package in _SQL_PACKAGES
        for path in (files(package) / "sql").iterdir()
    }


def has_definition(name: str) -> bool:
    return name in _load_statements()


def sql_definition(name: str) -> str:
    """Return the reference query ``name`` with its dependencies inlined as CTEs."""
    query = _load_statements()[name]
    dependencies = [
        use for line in _USES_PATTERN.findall(query) for use in line.split(", ")
    ]
    return _prepend_ctes(dict(map(_resolve_dependency, dependencies)), query)


def _resolve_dependency(use: str) -> tuple[str, str]:
    name, *overrides = use.split(" with ")
    pairs = (override.split(" as ") for override in overrides)
    input_ctes = {table: sql_definition(source) for source, table in pairs}
    return name, _prepend_ctes(input_ctes, sql_definition(name))


def _prepend_ctes(ctes: dict[str, str], query: str) -> str:
    cte_sql = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query})\n" if ctes else query
