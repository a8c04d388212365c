"""Reference SQL of the jobs, for cross-checking them with another engine.

Each query has a ``.sql`` file beside the code that computes it, named after
the query. A file may start with ``-- uses: a, b`` to read the results of other
files; `reference_sql` inlines those as common table expressions, so the text
runs on its own over views named after the source tables.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_FOLDERS = ("operators", "plans", "streaming")


@lru_cache(maxsize=None)
def _files() -> dict[str, Path]:
    out: dict[str, Path] = {}
    for folder in _FOLDERS:
        for path in sorted((_ROOT / folder).glob("*.sql")):
            out[path.stem] = path
    return out


def available() -> list[str]:
    return sorted(_files())


def _body(name: str) -> tuple[list[str], str]:
    text = _files()[name].read_text()
    uses: list[str] = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses = [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
            break
    return uses, text.strip().rstrip(";")


def reference_sql(name: str) -> str:
    """Self-contained SQL text for query `name`."""
    order: list[str] = []

    def visit(n: str, trail: tuple[str, ...]) -> None:
        if n in order:
            return
        if n in trail:
            raise ValueError(f"cycle in reference SQL: {trail + (n,)}")
        for dep in _body(n)[0]:
            visit(dep, trail + (n,))
        order.append(n)

    visit(name, ())
    *deps, last = order
    if not deps:
        return _body(last)[1]
    ctes = ",\n".join(f"{d} AS (\n{_body(d)[1]}\n)" for d in deps)
    main = _body(last)[1]
    if main.lstrip().upper().startswith("WITH") or "\nWITH " in main.upper():
        # Nest a query that has its own WITH clause.
        return f"WITH {ctes}\nSELECT * FROM (\n{main}\n)"
    return f"WITH {ctes}\n{main}"
