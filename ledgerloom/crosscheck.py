"""DuckDB SQL reference implementations used to validate the Spark jobs' results.

Each ``sql/NAME.sql`` file is stored next to the code it checks and contains one SELECT, written for
clarity over speed. An optional first line ``-- uses: a, b`` declares the files it depends on.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def has_crosscheck(name: str) -> bool:
    return name in _find_sql_files()


def build_crosscheck_sql(name: str) -> str:
    """Build a self-contained query over the raw tables, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _find_sql_files()[cte_name].read_text(encoding="utf-8")
        header = sql.partition("\n")[0]
        if header.startswith(_USES_DIRECTIVE):
            for dependency in header.removeprefix(_USES_DIRECTIVE).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
