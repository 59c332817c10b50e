"""Keeping a table's own columns apart from an operator's working columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_own_columns(table: DataFrame, run: Callable[[DataFrame, Callable[[str], str]], DataFrame], new: list[str]) -> DataFrame:
    """Run an operator on ``table`` with all columns renamed, and give them their names back.

    ``run`` takes the renamed table and a function from old names to renamed
    ones.  It may leave columns out.  Its columns ``new`` replace those of the
    table with the same names.  No name of the table can clash with a working
    column.
    """
    renamed = {name: f"input column {k}" for k, name in enumerate(table.columns)}
    out = run(table.toDF(*renamed.values()), renamed.__getitem__)
    kept = [F.col(f"`{inner}`").alias(name) for name, inner in renamed.items() if inner in out.columns and name not in new]
    return out.select(*kept, *new)
