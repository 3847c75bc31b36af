"""Reference queries in plain DuckDB SQL that specify each job's expected output.

A job's specification is the file ``sql/<job>.sql`` in its package. It is written for clarity rather than scale, shares
no code with the job, and serves as the test oracle. A ``-- uses: a, b`` line makes other statements available as CTEs.
A ``{{a}}`` placeholder inlines the full query of another statement, which then reads the tables in scope at that point.
"""

import functools
import re
from importlib import resources

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@functools.cache
def _load_statements() -> dict[str, str]:
    sql_dirs = [
        package / "sql"
        for package in resources.files("anchorline").iterdir()
        if package.is_dir()
    ]
    files = [
        file for sql_dir in sql_dirs if sql_dir.is_dir() for file in sql_dir.iterdir()
    ]
    return {file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep.strip()
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(",")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


def has_specification(name: str) -> bool:
    """Return whether the job has a SQL specification."""
    return name in _load_statements()


def build_specification(name: str) -> str:
    """Build the job's specification as a single self-contained query over the source tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: build_specification(match[1]),
        f"WITH {ctes}\nSELECT * FROM {name}",
    )
