"""Reference SQL definitions for validating query results with DuckDB.

Each package keeps one file per query or shared CTE in its `sql` folder. The definitions favour
obvious correctness over performance; no job runs them. Header comments declare dependencies:

    -- uses: a, b      the other definitions that this one selects from
    -- records: c      a definition whose drop records replace the five raw tables
    -- more records: c a definition whose records are appended to those tables
"""

import re
from functools import cache
from pathlib import Path

from wardmart.entities import ENTITIES


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def names() -> list[str]:
    return sorted(_load_sql_files())


def build_statement(name: str) -> str:
    """Build the definition as one statement over the input tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in _resolve_steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_steps(name: str) -> dict[str, str]:
    sql, ctes = _load_sql_files()[name], {}
    extra_sources = _parse_header_list(sql, "more records")
    for source in [*_parse_header_list(sql, "records"), *extra_sources]:
        ctes |= _resolve_steps(source)
        for entity in ENTITIES:
            table = f"raw_{entity.name}"
            columns = f"{', '.join(entity.fields)}, run_date"
            ctes[table] = (
                f"SELECT {columns}, file_path FROM {source} WHERE entity = '{entity.name}'\n"
            )
            if extra_sources:
                ctes[table] += f"UNION ALL SELECT {columns}, NULL FROM main.{table}\n"
    for dependency in _parse_header_list(sql, "uses"):
        ctes |= _resolve_steps(dependency)
    return ctes | {name: sql}


def _parse_header_list(sql: str, label: str) -> list[str]:
    match = re.search(rf"^-- {label}: (.+)$", sql, re.MULTILINE)
    return match[1].split(", ") if match else []
