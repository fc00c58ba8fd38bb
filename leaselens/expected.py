"""The exact results of jobs, stated as plain DuckDB queries over the input tables.

Each query lies in the ``sql`` folder beside its job and follows the naive definition: all pairs, one
global window. It documents the job, and the tests hold the distributed plan to it.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def get_expected_sql(job: Callable) -> str | None:
    """The query that returns what ``job`` returns, or None for trained models, sketches and open choices."""
    source = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return source.read_text(encoding="utf-8") if source.is_file() else None
