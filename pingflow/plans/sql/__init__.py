"""DuckDB reference SQL for the ready-made jobs, one file per job.

Each ``<job>.sql`` states, in plain SQL over the views ``pings``,
``zone_allowlist`` and ``zone_clusters``, what the job of the same name in
``pingflow.plans.jobs`` returns.  The statements are written in a different
shape from the Spark plans (rank self-joins, anti-joins, correlated
subqueries) and serve as independent checks of them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
