"""Independent reference implementations of the queries in DuckDB SQL.

The files in ``sql/`` favor clarity over performance: they use the many-to-many joins and global
sorts that the Spark code must avoid. They read the staging tables by name and can declare
dependencies on each other with a line such as ``-- uses: purchases, stock``. Fact surrogate keys,
which may be assigned in any order, are expressed as plain row numbers.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_sql_queries() -> list[str]:
    """Return the names of all SQL queries, including shared dependencies."""
    return sorted(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())


def load_sql(name: str) -> str:
    """Return the named query as a self-contained statement, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency in re.findall(
            r"\w+", "".join(re.findall(r"^-- uses:(.*)$", sql, re.MULTILINE))
        ):
            add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
