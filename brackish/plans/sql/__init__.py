"""Reference SQL for the probe and side-table jobs, one `.sql` file per job, written for DuckDB over
the raw tables registered as views under their own names.

A file may name another job's result as `@name@`; `load_sql` replaces the token with that job's
SQL in parentheses, so a query over the clean series reads `FROM @clean_probe_series@ AS c`.
These files state what each job returns; the tests run them against the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).resolve().parent
_TOKEN = re.compile(r"@([a-z_0-9]+)@")


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def load_sql(name: str) -> str:
    """The SQL of job `name` with every `@other@` token expanded."""
    text = (_DIR / f"{name}.sql").read_text()
    return _TOKEN.sub(lambda m: "(\n" + load_sql(m.group(1)) + "\n)", text)
