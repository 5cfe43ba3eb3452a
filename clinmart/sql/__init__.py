"""Reference SQL for the pipeline tables and reports, for cross-checking results.

Each ``<name>.sql`` file states in plain SQL what the table of that name
holds, reading the landed tables and other tables of this folder by name.
:func:`standalone` inlines the tables a query reads as common table
expressions, so it runs against the landed tables alone in any engine that
speaks this dialect (DuckDB).
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources


@cache
def names() -> tuple[str, ...]:
    """Names of all reference queries."""
    return tuple(
        sorted(p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
    )


@cache
def load(name: str) -> str:
    """The SQL text of one reference query."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text().strip()


def _body(name: str) -> str:
    lines = [ln for ln in load(name).splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def dependencies(name: str) -> list[str]:
    """Other reference queries that ``name`` reads, directly or indirectly, in build order."""
    ordered: list[str] = []

    def visit(n: str) -> None:
        text = _body(n)
        for other in names():
            if other != n and other not in ordered and re.search(rf"\b{other}\b", text):
                visit(other)
                if other not in ordered:
                    ordered.append(other)

    visit(name)
    return ordered


def standalone(name: str) -> str:
    """``name`` with every reference query it reads inlined as a common table expression."""
    deps = dependencies(name)
    main = _body(name)
    if not deps:
        return main
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in deps)
    if re.match(r"(?is)^with\s", main):
        return f"WITH {ctes},\n{main[4:].lstrip()}"
    return f"WITH {ctes}\n{main}"
