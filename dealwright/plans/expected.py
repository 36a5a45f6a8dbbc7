"""DuckDB reference queries that define each job's expected output with default arguments.

Each ``.sql`` file next to the jobs defines a relation of the same name and is written for clarity
rather than scale. Two header directives declare dependencies between the files:

``-- Uses: a, b``
    The query reads the relations defined in ``a.sql`` and ``b.sql``.
``-- Swaps: a=b``
    Within this query, every reference to ``a`` resolves to the relation ``b`` instead.
"""

import re
from functools import cache
from pathlib import Path


@cache
def sql_files() -> dict[str, Path]:
    """Return the SQL file paths, keyed by relation name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def build_expected_sql(name: str) -> str:
    """Build a self-contained query over the raw tables for the named relation."""
    return inline_dependencies(_read_sql_file(name))


def inline_dependencies(sql: str) -> str:
    """Prepend the dependencies declared in the query's header as CTEs."""
    swaps = (swap.split("=") for swap in _parse_header(sql, "Swaps"))
    overrides = {name: build_expected_sql(replacement) for name, replacement in swaps}
    # Define all overrides before shadowing any name, so they read the original relations.
    ctes = {f"_{name}": query for name, query in overrides.items()}
    ctes |= {name: f"SELECT * FROM _{name}\n" for name in overrides}

    def add_dependencies(query: str) -> None:
        for name in _parse_header(query, "Uses"):
            if name in ctes:
                continue
            definition = _read_sql_file(name)
            if _parse_header(definition, "Swaps"):
                definition = inline_dependencies(definition)
            else:
                add_dependencies(definition)
            ctes[name] = definition

    add_dependencies(sql)
    if not ctes:
        return sql
    definitions = ",\n".join(f"{name} AS (\n{query})" for name, query in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})\n"


def _read_sql_file(name: str) -> str:
    return sql_files()[name].read_text(encoding="utf-8")


def _parse_header(sql: str, directive: str) -> list[str]:
    lines = re.findall(rf"^-- {directive}: (.+)$", sql, re.MULTILINE)
    return [entry for line in lines for entry in line.split(", ")]
