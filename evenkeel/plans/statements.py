"""SQL statements of what some jobs compute, kept beside the jobs as ``<job>.sql``.

Each statement runs in DuckDB over the input tables registered as views under their own names,
and states the job's result independently of Spark; the tests compare the two. A statement that
begins with ``-- after <steps>`` goes on from the common table expressions in ``steps/<steps>.sql``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def result_sql(folder: Path = _HERE) -> dict[str, str]:
    """Job name to SQL text, for every ``.sql`` file in ``folder``: by default those of the jobs."""
    return {p.stem: _statement(p.read_text()) for p in sorted(folder.glob("*.sql"))}


def _statement(text: str) -> str:
    first, _, rest = text.partition("\n")
    if not first.startswith("-- after "):
        return text
    steps = _HERE / "steps" / f"{first.removeprefix('-- after ')}.sql"
    return f"WITH {steps.read_text().partition(chr(10))[2]}{rest}"
