"""Nested documents: splitting into root and child tables, and JSON text.

``normalize_nested`` is driven by the schema alone: struct fields become
``a__b`` columns, lists of structs become child tables (``posexplode_outer``
keeps nothing for empty or NULL lists), and anything below the nesting limit
stays as JSON text.  Each child row carries the root key, its parent's list
positions and its own position, so a document can be merged or rebuilt
without a generated id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEP = "__"
# NULL fields are written as null; times keep their microseconds.
JSON_OPTIONS = {"ignoreNullFields": "false",
                "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def to_json_text(c: Column) -> Column:
    """Compact JSON text of a struct, list or map value; NULL stays NULL and
    NULL fields are written as ``null``."""
    return F.to_json(c, JSON_OPTIONS)


def nested_to_json(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace the listed struct/list/map columns by their JSON text."""
    wanted = set(cols)
    return df.select(*[to_json_text(F.col(f"`{c}`")).alias(c) if c in wanted else F.col(f"`{c}`")
                       for c in df.columns])


def _flatten(expr: Column, dtype: T.DataType, prefix: str, level: int, max_nesting: int):
    """Columns of one table level and the lists that open child tables."""
    cols: list[Column] = []
    children: list[tuple[str, Column, T.DataType]] = []
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            name = f"{prefix}{SEP}{f.name}" if prefix else f.name
            sub = expr.getField(f.name)
            c, ch = _flatten(sub, f.dataType, name, level, max_nesting)
            cols.extend(c)
            children.extend(ch)
    elif isinstance(dtype, T.ArrayType) and level < max_nesting:
        children.append((prefix, expr, dtype.elementType))
    elif isinstance(dtype, (T.ArrayType, T.MapType)):
        cols.append(to_json_text(expr).alias(prefix))
    else:
        cols.append(expr.alias(prefix))
    return cols, children


def normalize_nested(df: DataFrame, name: str, key: Sequence[str],
                     max_nesting: int = 1) -> dict[str, DataFrame]:
    """Split documents into ``{table name: DataFrame}``.

    The root table is ``name``; a list at path ``a.b`` opens the child table
    ``name__a__b``.  Child rows carry the root ``key`` columns, the positions of
    their parent lists (``_pos_1``, ...) and their own 0-based position
    ``_pos``.  Lists deeper than ``max_nesting`` are kept as JSON text; a list
    of plain values becomes a child table with a ``value`` column.
    """
    key = list(key)
    missing = [k for k in key if k not in df.columns]
    if missing:
        raise ValueError(f"root key columns not found: {missing}")
    tables: dict[str, DataFrame] = {}

    def build(frame: DataFrame, fields, table: str, carried: list[str], level: int):
        cols: list[Column] = []
        children = []
        for prefix, expr, dtype in fields:
            c, ch = _flatten(expr, dtype, prefix, level, max_nesting)
            cols.extend(c)
            children.extend(ch)
        tables[table] = frame.select(*[F.col(f"`{c}`") for c in carried], *cols)
        carry = carried or key
        depth = sum(1 for c in carry if c.startswith("_pos"))
        renamed = [f"_pos_{depth}" if c == "_pos" else c for c in carry]
        for path, arr, elem in children:
            base = (frame.select(*[F.col(f"`{c}`").alias(r) for c, r in zip(carry, renamed)],
                                 F.posexplode_outer(arr).alias("_pos", "_elem"))
                    .where(F.col("_pos").isNotNull()))
            elem_prefix = "" if isinstance(elem, T.StructType) else "value"
            build(base, [(elem_prefix, F.col("_elem"), elem)], f"{table}{SEP}{path}",
                  renamed + ["_pos"], level + 1)

    build(df, [(f.name, F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields],
          name, [], 0)
    return tables
