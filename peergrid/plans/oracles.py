"""Reference SQL for queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file computes the same rows as the query of that
name, in DuckDB's dialect, over the exports registered as views under
their table names.  ``_prelude.sql`` holds the shared readings (current
reviews, roster, distinct assessments, report rows) as CTEs; a query file
either continues the CTE list (starting with a comma) or is the final
SELECT.  The test suite runs them and compares with the Spark results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "sql"


def _compose(body: str, prelude: str) -> str:
    return f"WITH {prelude.strip()}\n{body.strip()}\n"


def _load() -> dict[str, str]:
    prelude_lines = [ln for ln in (_HERE / "_prelude.sql").read_text().splitlines() if not ln.startswith("--")]
    prelude = "\n".join(prelude_lines)
    return {p.stem: _compose(p.read_text(), prelude) for p in sorted(_HERE.glob("*.sql"))
            if not p.stem.startswith("_")}


ORACLES: dict[str, str] = _load()
