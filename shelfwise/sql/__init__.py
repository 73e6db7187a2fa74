"""DuckDB statements that state what some jobs return, used to test the
Spark jobs against an independent engine.

warehouse_ctes.sql holds the staging, cleaning and fact steps as common table
expressions over the view transactions_raw; every other file is named for
the job it checks and extends that chain with its own final query.
"""

from __future__ import annotations

from importlib import resources

_SHARED = "warehouse_ctes.sql"


def oracle_statements() -> dict[str, str]:
    """Job name -> complete DuckDB statement over the input-table views."""
    files = {item.name: item.read_text() for item in resources.files(__name__).iterdir()
             if item.name.endswith(".sql")}
    shared = files.pop(_SHARED)
    return {name[:-4]: f"WITH\n{shared}\n{body}" for name, body in files.items()}
