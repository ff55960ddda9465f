"""Reference SQL of the queries, gathered from the plan modules."""

from __future__ import annotations

from autolot.plans import cleaning, pages, registry, training


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB statement over the input tables that states its result."""
    out: dict[str, str] = {}
    for module in (cleaning, pages, registry, training,):
        out.update(getattr(module, "REFERENCE_SQL", {}))
    return out
