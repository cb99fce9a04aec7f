"""Reference DuckDB queries for the jobs that return exact results.

Each query is in the ``sql`` folder next to its job and reads the input tables as views of the same
names. The queries favour clarity over scalability, and the tests compare job output against them.
A ``$name`` placeholder is expanded to the query of that name, as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE = Path(__file__).parent


def list_jobs_with_sql() -> list[str]:
    return sorted(path.stem for path in PACKAGE.glob("*/sql/*.sql"))


def load_job_sql(name: str) -> str:
    (path,) = PACKAGE.glob(f"*/sql/**/{name}.sql")
    return re.sub(
        r"\$(\w+)", lambda match: f"({load_job_sql(match[1])})", path.read_text("utf-8")
    )
