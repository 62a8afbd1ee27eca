"""Reference SQL (DuckDB dialect) stating what some queries return, one file per query.

The SQL reads the tables as views named after them; tests run it next to the
Spark query and compare the results as multisets.
"""

from __future__ import annotations

from importlib import resources


# Queries stated over the normalized table: ``daily`` is the daily normalization's SQL.
CONTRACT_MIX_BY_SOURCE = """
SELECT source, contract_type, count(*) AS n FROM daily GROUP BY source, contract_type
"""

NEW_OFFERS_PER_DAY = """
, seen AS (SELECT DISTINCT source, id, snapshot_date FROM daily WHERE id IS NOT NULL)
, firsts AS (SELECT source, id, min(snapshot_date) AS first_day FROM seen GROUP BY source, id)
SELECT s.source, s.snapshot_date, count(*) AS n_seen, count(*) FILTER (WHERE s.snapshot_date = f.first_day) AS n_new
FROM seen s JOIN firsts f ON s.source = f.source AND s.id = f.id
GROUP BY s.source, s.snapshot_date
"""

OVER_DAILY = {"contract_mix_by_source": CONTRACT_MIX_BY_SOURCE, "new_offers_per_day": NEW_OFFERS_PER_DAY}


def _over_daily(daily_sql: str, tail: str) -> str:
    """``tail`` reads the CTE ``daily``; a tail starting with a comma adds CTEs of its own."""
    return f"WITH daily AS (\n{daily_sql.strip()}\n)\n{tail.strip()}"


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    for name, tail in OVER_DAILY.items():
        out[name] = _over_daily(out["daily_offers"], tail)
    return out
