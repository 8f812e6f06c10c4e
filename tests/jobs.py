"""Look up a query's ``(spark, folder)`` function by its name in the library."""

from __future__ import annotations

from pathlib import Path

import encore
PACKAGE = Path(encore.__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Every reference SQL file of the library, by query name."""
    return {p.stem: p.read_text() for sub in ("operators", "plans", "streaming")
            for p in sorted((PACKAGE / sub).glob("*.sql"))}
