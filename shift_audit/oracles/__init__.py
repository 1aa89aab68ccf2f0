"""DuckDB statements that state what the jobs return, used to test them.

Each ``.sql`` file in this folder is named after the job it checks and runs
over views named after the input tables.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

ORACLE_SQL: dict[str, str] = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
