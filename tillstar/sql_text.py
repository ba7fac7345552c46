"""Reference SQL queries that the tests use to verify job output.

Each package keeps them in its ``sql`` folder, in DuckDB's dialect, written for clarity rather than scale.
A first line such as ``-- uses: current_orders, current_lines`` declares dependencies on other queries.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def definitions() -> dict[str, str]:
    """Return all queries by name, with their dependencies inlined as CTEs."""
    queries = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }

    def resolve_dependencies(name: str) -> list[str]:
        first_line = queries[name].partition("\n")[0]
        direct_deps = (
            first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
            if first_line.startswith(_USES_DIRECTIVE)
            else []
        )
        return list(
            dict.fromkeys(
                dep
                for direct_dep in direct_deps
                for dep in (*resolve_dependencies(direct_dep), direct_dep)
            )
        )

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{dep} AS (\n{queries[dep]})" for dep in resolve_dependencies(name)
        )
        return (
            f"WITH {ctes}\nSELECT * FROM (\n{queries[name]})" if ctes else queries[name]
        )

    return {name: build_query(name) for name in queries}
