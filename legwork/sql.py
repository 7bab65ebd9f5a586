"""Reference SQL (DuckDB dialect) over the input tables for each job with an exact result.

The statements live alongside the jobs, in ``plans/sql`` and ``streaming/sql``. They define each job's
expected output, favouring clarity over scalability, and the tests compare the jobs against them.
"""

import re
from importlib.resources import files

_CTE_PATTERN = re.compile(r"^(\w+) AS \(\n.*?^\)", re.MULTILINE | re.DOTALL)


def load_statements() -> dict[str, str]:
    """Return the SQL statements keyed by job name, each with its required shared CTEs prepended."""
    sql_by_name = {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for package in ("legwork.plans", "legwork.streaming")
        for path in (files(package) / "sql").iterdir()
    }
    shared_ctes = sql_by_name.pop("shared_terms")
    return {
        name: prepend_ctes(statement, shared_ctes)
        for name, statement in sorted(sql_by_name.items())
    }


def prepend_ctes(statement: str, shared_ctes: str | None = None) -> str:
    """Prepend the CTEs from ``shared_terms.sql`` that ``statement`` depends on, directly or transitively."""
    shared_ctes = shared_ctes or (
        files("legwork.plans") / "sql" / "shared_terms.sql"
    ).read_text(encoding="utf-8")
    required_ctes: list[str] = []
    for cte_match in reversed(list(_CTE_PATTERN.finditer(shared_ctes))):
        if re.search(rf"\b{cte_match[1]}\b", "\n".join([statement, *required_ctes])):
            required_ctes.insert(0, cte_match[0])
    definitions = ",\n".join(required_ctes)
    return (
        f"WITH {definitions}\nSELECT * FROM (\n{statement.rstrip()}\n)"
        if required_ctes
        else statement
    )
