"""Jobs: one function per named query, taking a session and a landing folder.

Some jobs have reference SQL for DuckDB next to them (``*.sql``), stating
their result independently of Spark; tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(*parts: str) -> str:
    """Concatenate the named ``.sql`` files of this folder into one statement."""
    return "\n".join((_HERE / f"{part}.sql").read_text() for part in parts)
