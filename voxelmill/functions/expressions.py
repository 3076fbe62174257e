"""General helpers for building expressions."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, inline, lit, struct


def literal_rows(rows: Sequence[Mapping], fields_ddl: str) -> Column:
    """Return a small constant table as an array of structs. One JSON literal builds much faster than one per value."""
    return from_json(lit(json.dumps(rows)), f"array<struct<{fields_ddl}>>")


def evaluate_once(**columns: Column) -> Column:
    """Select the named columns so that each is evaluated once per row.

    The optimizer inlines an ordinary projection into every filter and branch that uses it, which multiplies
    the cost of scanning a whole file's text. Generators act as an optimization barrier, so this emits the
    values from a single-row generator.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )
