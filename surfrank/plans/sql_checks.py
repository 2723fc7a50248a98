"""Cross-check SQL of the jobs that SQL can state, for checking results in DuckDB.

Each ``<job>.sql`` file beside this module computes the same rows as the job of that name
over tables registered as views under their table names (``dump_lines``, ``page_updates``,
``state_lines``, ``run_snapshots``). The statements are written for DuckDB: its regular
expression ``.`` also matches U+0085 and U+2028, so the patterns exclude Java's line
terminators explicitly to read lines the way the Spark jobs do.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statements() -> dict[str, str]:
    """Job name to SQL text, for every job that has a cross-check statement."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
