"""DuckDB SQL reference implementations of the exact queries, run against the input tables.

The statements live in ``sql`` directories next to the code they validate. They are deliberately naive: merges
are replayed one snapshot at a time and searches compare all pairs, so they share no optimizations with the Spark
plans and are only suitable for small datasets. A statement can select from another by its file name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def has_statement(name: str) -> bool:
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build a self-contained SELECT that includes its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(
            r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[cte_name]
        ):
            if has_statement(dependency) and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
