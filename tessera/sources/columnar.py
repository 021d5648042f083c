"""Tables stored column by column in JSON: each column maps row indexes to cells.

One record may hold a whole small table (a landed page, say). Turning rows into columns and back is
array work within the record, so nothing is shuffled and records never mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def columns_of_rows(rows: Column, names: Sequence[str]) -> Column:
    """An array of row structs as a struct with one map per column, from the row's index in the array
    ('0' for the first) to its cell. Null cells are left out."""
    indexed = F.transform(rows, lambda row, i: F.struct(i.cast("string").alias("index"), row.alias("row")))

    def cells(name: str) -> Column:
        filled = F.filter(indexed, lambda r: r["row"][name].isNotNull())
        return F.map_from_entries(F.transform(filled, lambda r: F.struct(r["index"], r["row"][name])))

    return F.struct(*[cells(name).alias(name) for name in names])


def rows_of_columns(columns: Column, names: Sequence[str]) -> Column:
    """The rows behind ``columns_of_rows`` as an array of structs with ``row_index`` and one field per
    column, in order of their index as a number. A cell missing from its column is null; a column
    missing altogether is null in every row. Keys that are no whole numbers belong to no row."""
    empty = F.create_map().cast("map<string,string>")
    cells = {name: F.coalesce(columns[name], empty) for name in names}
    keys = F.array_distinct(F.flatten(F.array(*[F.map_keys(c) for c in cells.values()])))
    indexes = F.array_sort(F.transform(F.filter(keys, lambda k: k.rlike(r"^\d{1,9}$")), lambda k: F.struct(k.cast("int").alias("at"), k.alias("key"))))
    return F.transform(indexes, lambda i: F.struct(i["at"].alias("row_index"), *[c[i["key"]].alias(name) for name, c in cells.items()]))


def column_schema(names: Sequence[str]) -> str:
    """Type of a table stored by ``columns_of_rows``."""
    return f"struct<{', '.join(f'{name}: map<string, string>' for name in names)}>"
