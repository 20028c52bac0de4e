"""Reference SQL for the queries, for cross-checking results in DuckDB.

The statements live in ``reelframe.plans.reference_sql``, beside the plans
they describe.  Tests run the SQL and the Spark job on the same small tables
and compare the rows.
"""

from __future__ import annotations

from reelframe.plans.reference_sql import BY_QUERY


def oracle_queries() -> dict[str, str]:
    """``{query name: SQL text}`` for every query that has reference SQL."""
    return dict(BY_QUERY)
