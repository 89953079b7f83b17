"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each file is named after the job it restates and reads the source tables
under their own names.  ``{{name}}`` stands for the statement in another file.
The test suite compares every job with its file.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def statement(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda other: statement(other[1]), text)
