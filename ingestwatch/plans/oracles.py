"""Reference SQL of the jobs whose result plain SQL states exactly.

The statements live as ``.sql`` files beside the operators
(``ingestwatch/operators/sql``), one per job, named for the job.  They run
on DuckDB over the telemetry tables registered as views under their own
names, with the session time zone set to UTC; the tests compare each Spark
job with its statement.  Fragments whose name starts with '_' are shared
common table expressions, inserted where a statement names them in braces; ``{query:NAME}`` inserts the statement of job NAME.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent.parent / "operators" / "sql"


def _fragments() -> dict[str, str]:
    return {p.stem[1:]: p.read_text().strip() for p in SQL_DIR.glob("_*.sql")}


def fill(text: str) -> str:
    """Insert the statements of ``{query:NAME}`` and the shared fragments into ``text``."""
    for other in re.findall(r"\{query:(\w+)\}", text):
        text = text.replace("{query:" + other + "}", load(other))
    for key, fragment in _fragments().items():
        body = "\n".join(line for line in fragment.splitlines() if not line.startswith("--"))
        text = text.replace("{" + key + "}", body)
    return text


def load(name: str) -> str:
    """The reference statement of job ``name`` with shared fragments filled in."""
    return fill((SQL_DIR / f"{name}.sql").read_text())


def all_oracles() -> dict[str, str]:
    return {p.stem: load(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))
            if not p.stem.startswith("_")}


ORACLES: dict[str, str] = all_oracles()
