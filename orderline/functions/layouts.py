"""Resolve columns by name in files with different column layouts.

Names are resolved to an array of positions once per file. That array is then used to index
into each of the file's records.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def find_column_positions(header_col: str, names: Iterable[str]) -> Column:
    """Return each name's first zero-based index in the ``header_col`` array, or -1 if missing."""
    lookups = ", ".join(
        f"int(array_position({header_col}, '{name}')) - 1" for name in names
    )
    return expr(f"array({lookups})")


def select_by_position(
    values_col: str, positions_col: str, columns: Iterable[str]
) -> list[Column]:
    """Select array elements as named columns, using indices from :func:`find_column_positions`."""
    return [
        expr(f"get({values_col}, {positions_col}[{i}]) AS {name}")
        for i, name in enumerate(columns)
    ]
