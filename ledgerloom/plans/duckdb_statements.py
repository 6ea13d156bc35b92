"""Single-node SQL statements of what the Spark jobs compute, for cross-checking results.

Each ``sql/<job>.sql`` file holds the final SELECT of one job; it runs after the common table
expressions of ``sql/normalized_model.sql``, over DuckDB views named like the input tables.
The statements are test oracles only: the jobs themselves never run them.
"""

from __future__ import annotations

from importlib import resources

_SQL = resources.files("ledgerloom.plans") / "sql"


_MODELS = ("normalized_model.sql", "incremental_model.sql")


def available() -> list[str]:
    """Names of the jobs that have a statement."""
    return sorted(p.name[: -len(".sql")] for p in _SQL.iterdir() if p.name.endswith(".sql") and p.name not in _MODELS)


def duckdb_sql(job: str) -> str:
    """The complete statement for ``job``: the shared models followed by the job's SELECT."""
    models = "\n".join((_SQL / m).read_text() for m in _MODELS)
    return models + "\n" + (_SQL / f"{job}.sql").read_text()
