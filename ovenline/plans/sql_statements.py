"""Plain-SQL statements of what some jobs return, kept beside the jobs.

Each ``sql/NAME.sql`` file states, in portable SQL over the raw tables
registered as views under their own names, the result of the job ``NAME``
with its default parameters. They are an executable specification: the
tests run them on an embedded SQL engine and compare with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# ``<<name>>`` inside a statement stands for the statement of job ``name``,
# so derived tables (orders, order lines, status history) are stated once.
INCLUDE = re.compile(r"<<(\w+)>>")


def statement(name: str, _seen: tuple[str, ...] = ()) -> str:
    """The SQL text stating what job ``name`` returns, includes expanded."""
    if name in _seen:
        raise ValueError(f"statement {name} includes itself")
    text = (SQL_DIR / f"{name}.sql").read_text()
    return INCLUDE.sub(lambda m: _strip(statement(m.group(1), _seen + (name,))), text)


def _strip(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


def statements() -> dict[str, str]:
    """Every stated job, by name."""
    return {path.stem: statement(path.stem) for path in sorted(SQL_DIR.glob("*.sql"))}
