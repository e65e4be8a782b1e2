"""Reference implementations of the queries in plain DuckDB SQL.

Each statement lives in the ``sql`` folder next to its query and is written for clarity
rather than scale. Tests compare the Spark jobs against these statements.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statement_files() -> dict[str, Path]:
    """Map each statement name to its SQL file."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def render_sql(name: str) -> str:
    """Render statement ``name`` as a query over the raw tables, with its dependencies as CTEs.

    An ``{{other}}`` placeholder inlines that whole statement, which then resolves tables in the enclosing scope.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = statement_files()[cte_name].read_text(encoding="utf-8")
        for source in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if source in statement_files() and source not in ctes:
                add_cte(source)
        ctes[cte_name] = re.sub(
            r"\{\{(\w+)\}\}", lambda match: render_sql(match[1]), sql
        )

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
