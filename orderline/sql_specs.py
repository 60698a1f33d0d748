"""Reference DuckDB SQL that defines each query's expected result for the tests.

The statements live in the ``sql`` directory next to the code they describe. They run against views
named after the input tables, and ``$name`` expands to the contents of ``name.sql``. They exist
only in the source tree and are excluded from the built package.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_spec(name: str) -> bool:
    """Return whether the query has a SQL spec. Estimates and models cannot be specified in SQL."""
    return name in _SQL_FILES


def load_sql_spec(name: str) -> str:
    """Load the named SQL statement, recursively expanding its placeholders."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {ref: load_sql_spec(ref) for ref in template.get_identifiers()}
    )
