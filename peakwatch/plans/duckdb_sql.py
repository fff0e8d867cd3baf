"""DuckDB statements that state what the deterministic queries return.

They are an independent second implementation used to cross-check the
Spark plans: each statement runs over DuckDB views named after the landed
tables.  ``layers.sql`` holds the warehouse layers as common table
expressions; each query file holds the final SELECT over them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "layers")


def statement(name: str) -> str:
    """Full DuckDB statement for query ``name``."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    if body.lstrip().upper().startswith("WITH"):
        raise ValueError("query files contain only the final SELECT")
    layers = (SQL_DIR / "layers.sql").read_text()
    layers = "\n".join(line for line in layers.splitlines() if not line.lstrip().startswith("--"))
    return f"WITH {layers.strip()}\n{body.strip()}\n"
