"""Jobs: each takes ``(spark, root)`` with ``root`` the folder of raw tables.

Some jobs have a reference statement of their result in plain SQL, stored as
``<job>.sql`` beside this package's modules and loaded with ``reference_sql``.
"""

from __future__ import annotations

from pathlib import Path


def reference_sql(name: str) -> str:
    """The SQL text that states the result of job ``name`` over the raw tables."""
    return (Path(__file__).parent / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Jobs that have a reference SQL statement."""
    return sorted(p.stem for p in Path(__file__).parent.glob("*.sql"))
