"""Load the reference SQL definitions stored alongside the queries.

Each .sql file defines a query's expected result in the DuckDB dialect, reading the input tables as
views in a UTC session. The test suite validates the Spark queries against them. A file can declare
dependencies with a directive such as `-- uses: tagged_posts, default_topics`. A file that starts
with a directive such as `-- repeats: ingest_posts, with api_responses as` reuses another
definition, substituting its own statement for the named input table.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_REPEATS_DIRECTIVE = re.compile(r"-- repeats: (?P<other>\w+), with (?P<table>\w+) as")


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def _get_dependencies(name: str) -> dict[str, list[str]]:
    direct_deps = [
        dep
        for line in _USES_DIRECTIVE.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    graph = {name: direct_deps}
    for dep in direct_deps:
        graph |= _get_dependencies(dep)
    return graph


def _statement(name: str) -> str:
    sql = _load_sql_files()[name]
    if not (directive := _REPEATS_DIRECTIVE.match(sql)):
        return sql
    reused_sql = f"WITH {directive['table']} AS (FROM stand_in) FROM ({build_sql_definition(directive['other'])})"
    return f"WITH stand_in AS MATERIALIZED (\n{sql}) FROM ({reused_sql})"


def has_sql_definition(name: str) -> bool:
    """Return whether the query has a reference SQL definition."""
    return name in _load_sql_files()


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for the query, with its dependencies as CTEs."""
    cte_names = TopologicalSorter(_get_dependencies(name)).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_statement(cte_name)})"
        for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
