"""SQL statements of what the queries compute, for checking results.

Each `<name>.sql` file in this folder states one result in plain SQL over
the feed tables (as views named after them). A first line
`-- uses: a, b` names other results it builds on; `reference_sql(name)`
inlines those as common table expressions, so every statement stands alone.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def _read(name: str) -> tuple[list[str], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    deps: list[str] = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            deps = [d.strip() for d in line[len("-- uses:"):].split(",") if d.strip()]
            break
    return deps, text


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The standalone statement for `name`, with everything it uses inlined."""
    order: list[str] = []

    def visit(n: str, stack: tuple[str, ...] = ()) -> None:
        if n in order:
            return
        if n in stack:
            raise ValueError(f"cycle through {n}")
        deps, _ = _read(n)
        for d in deps:
            visit(d, stack + (n,))
        order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_read(n)[1].strip()}\n)" for n in order]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
