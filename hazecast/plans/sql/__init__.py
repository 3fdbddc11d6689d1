"""DuckDB SQL equivalents of the queries, written against views named after the input tables.

Each ``<query>.sql`` file defines one query. Leading directives such as ``-- uses: readings, bands`` declare
dependencies on other files, here or in ``parts``, which are included as common table expressions (CTEs).
``name=template(argument)`` includes ``parts/template.sql`` as the CTE ``name``, replacing ``$rows`` with ``argument``.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a query, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _add_cte(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _add_cte(cte_spec: str, ctes: dict[str, str]) -> None:
    name, _, template_call = cte_spec.strip().partition("=")
    if name in ctes:
        return
    file_stem, _, template_arg = (
        (template_call or name).removesuffix(")").partition("(")
    )
    sql = next(_SQL_DIR.rglob(f"{file_stem}.sql")).read_text(encoding="utf-8").strip()
    while sql.startswith(_USES_DIRECTIVE):
        dependencies, sql = sql.removeprefix(_USES_DIRECTIVE).split("\n", 1)
        for dependency in dependencies.split(","):
            _add_cte(dependency, ctes)
    ctes[name] = sql.replace("$rows", template_arg)
