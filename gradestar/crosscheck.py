"""Reference queries in DuckDB SQL for cross-checking the Spark plans on small datasets.

Each statement is stored as ``sql/<name>.sql`` in the query's package and can reference input tables and other
statements by name. ``$whitespace`` is a placeholder for the characters that ``strip_text`` removes.
"""

import re
from pathlib import Path

from gradestar.functions.text import WHITESPACE


def list_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_crosscheck_sql(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    sql_files, ctes = list_sql_files(), {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in sql_files and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql.replace("$whitespace", f"'{WHITESPACE}'")

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
