"""Reference SQL for the plans, written independently of the DataFrame code.

Each ``<query>.sql`` file states in plain SQL (DuckDB dialect, over views
named like the tables) what the query of the same name returns.  Tests run
both and compare the results.  ``$AS_OF`` stands for the run clock and
``${other}`` for the result of another query's SQL, used as a subquery.
"""

from __future__ import annotations

import re
from importlib import resources

from padrino import DEFAULT_AS_OF


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str, as_of: str = DEFAULT_AS_OF) -> str:
    """The reference SQL of ``name`` with the run clock filled in."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    text = re.sub(r"\$\{(\w+)\}", lambda m: "(" + reference_sql(m.group(1), as_of) + ")", text)
    return text.replace("$AS_OF", f"TIMESTAMP '{as_of}'")
