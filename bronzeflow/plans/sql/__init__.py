"""Reference SQL (DuckDB dialect) stating the expected rows of some jobs.

Each ``<job>.sql`` file is a query over the landing tables, registered as
views under their table names.  Files may refer to the shared views below,
which :func:`load` prepends as common table expressions.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
# Shared views, in dependency order.
SHARED = [
    "sales_converted", "good_sales", "cart_checks", "valid_carts", "valid_cart_lines",
    "user_checks", "valid_users", "latest_users",
]


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in SHARED)


def _mentions(text: str, view: str) -> bool:
    return re.search(rf"\b{view}\b", text) is not None


def load(name: str) -> str:
    """The complete SQL text of one job, shared views included as needed."""
    body = (_HERE / f"{name}.sql").read_text().strip()
    texts = {v: (_HERE / f"{v}.sql").read_text().strip() for v in SHARED}
    needed: set[str] = set()
    pending = [body]
    while pending:
        text = pending.pop()
        for v in SHARED:
            if v not in needed and _mentions(text, v):
                needed.add(v)
                pending.append(texts[v])
    if not needed:
        return body
    prefix = "WITH " + ",\n".join(f"{v} AS (\n{texts[v]}\n)" for v in SHARED if v in needed)
    if body.upper().startswith("WITH "):
        return prefix + ",\n" + body[5:]
    return prefix + "\n" + body
