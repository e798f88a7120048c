"""Access to the reference SQL files kept beside the operators.

Each ``.sql`` file states, in plain SQL over the stored tables, what one job
returns with its default parameters.  The test suite runs them in DuckDB and
compares the answers with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def sql_text(package: str, name: str) -> str:
    """The text of ``<name>.sql`` in ``package`` (e.g. ``pricelab.operators``)."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
