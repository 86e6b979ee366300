"""Reference implementations of the jobs in plain DuckDB SQL, not optimized for scale.

Each package keeps them in its `sql` folder, one file per result. They document what a job computes,
and the tests compare the Spark jobs against them. A query may select from the raw tables and from
any other definition by its file name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def definitions() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by file stem."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def build_standalone_query(sql: str) -> str:
    """Prepend the dependencies of `sql` as CTEs, so the query needs only the raw tables."""
    ctes = ",\n".join(
        f"{name} AS (\n{definitions()[name]})" for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def statement(name: str) -> str:
    """Return the named definition as a standalone query."""
    return build_standalone_query(definitions()[name])


def _resolve_dependencies(sql: str) -> list[str]:
    direct_deps = [
        name
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql)
        if name in definitions()
    ]
    ordered_deps = (
        dep
        for name in direct_deps
        for dep in [*_resolve_dependencies(definitions()[name]), name]
    )
    return list(dict.fromkeys(ordered_deps))
