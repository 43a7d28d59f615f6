"""What the queries return, stated a second time in DuckDB's SQL so that tests can compare the two.

The SQL is written to be plainly right, not fast. It expects each input table as a view of its
name, and ``{{name}}`` in a file stands for the text of ``shared/name.sql``.
"""

import re
from importlib import resources


def load_duckdb_sql(name: str) -> str:
    """The statement in ``<name>.sql``, with its shared parts filled in."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda part: "\n" + load_duckdb_sql(f"shared/{part[1]}"), text
    )
