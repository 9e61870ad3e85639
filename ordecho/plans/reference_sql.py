"""Reference SQL of queries whose result plain SQL states exactly.

Each ``sql/<query>.sql`` file is DuckDB SQL over the source tables registered
as views under their own names, with the queries' default parameters.  The
test suite runs both and compares the results as multisets.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every file in the ``sql`` folder."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
