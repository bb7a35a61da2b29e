"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each query's definition is stored next to its code as `sql/<query>.sql`. Definitions favor obvious
correctness over performance, and the tests validate the Spark code against them. Shared CTEs are
stored in `operators/sql`; a definition includes them with `-- uses: a, b` on its first line.
"""

from functools import cache
from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"
_QUERY_PACKAGES = ("plans", "streaming")


@cache
def _read_sql_files(*packages: str) -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in packages
        for file in files(f"linernotes.{package}").joinpath("sql").iterdir()
    }


def build_statement(name: str) -> str:
    """Build one SQL statement for definition `name`, including all its dependencies as CTEs."""
    sql_by_name = _read_sql_files("operators", *_QUERY_PACKAGES)

    def resolve_dependencies(cte: str) -> list[str]:
        header = sql_by_name[cte].partition("\n")[0]
        deps = (
            header.removeprefix(_USES_DIRECTIVE).split(",")
            if header.startswith(_USES_DIRECTIVE)
            else []
        )
        return [
            *(
                resolved
                for dep in deps
                for resolved in resolve_dependencies(dep.strip())
            ),
            cte,
        ]

    ctes = (
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in dict.fromkeys(resolve_dependencies(name))
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def sql_definitions() -> dict[str, str]:
    """Return a self-contained statement for each query, using the data directory's table names."""
    return {
        name: build_statement(name)
        for name in sorted(_read_sql_files(*_QUERY_PACKAGES))
    }
