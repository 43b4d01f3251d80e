"""Read a DataFrame's physical plan as text, the way a user would see it."""

from __future__ import annotations

import contextlib
import io


def plan_text(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


def count_nodes(plan: str, name: str) -> int:
    """Operator lines of ``name`` in a formatted plan's tree section."""
    tree = plan.split("\n\n")[0]
    return sum(1 for line in tree.splitlines() if name in line)
