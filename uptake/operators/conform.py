"""Shaping tables read from source systems: column selection, ordered steps,
type conformance, decimal coercion, all-NULL column removal, JSON unwrapping,
validation against a record model, and schema contracts.

Everything is decided from the schema and from whole-table aggregates (one
pass), never from the first row or the first batch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def select_columns(df: DataFrame, keep: Sequence[str] | None = None,
                   drop: Sequence[str] | None = None) -> DataFrame:
    """Keep the listed columns in the listed order, or drop the listed ones.
    An unknown name is an error.  Unselected columns are pruned from the scan."""
    known = set(df.columns)
    unknown = [c for c in list(keep or []) + list(drop or []) if c not in known]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    if keep is not None:
        return df.select(*[F.col(f"`{c}`") for c in keep])
    if drop:
        return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in set(drop)])
    return df


@dataclass(frozen=True)
class Step:
    """One processing step: an optional row filter, then an optional map.

    ``filter`` is a boolean Column (rows where it is true stay); ``map`` is a
    function from DataFrame to DataFrame (usually a ``select`` or
    ``withColumns``).  Both are plain Spark expressions, so steps fuse into
    the same generated code as the scan.
    """
    filter: Column | None = None
    map: Callable[[DataFrame], DataFrame] | None = None


def apply_steps(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply the steps in order; within one step the filter runs first."""
    for step in steps:
        if step.filter is not None:
            df = df.where(step.filter)
        if step.map is not None:
            df = step.map(df)
    return df


# ---------------------------------------------------------------------------
# Types as a source database reports them, conformed at three levels.

@dataclass(frozen=True)
class SourceColumn:
    """A reflected column: name, SQL type name, optional precision/scale/length."""
    name: str
    sql_type: str | None
    precision: int | None = None
    scale: int | None = None
    length: int | None = None


LEVELS = ("minimal", "full", "full_with_precision")


def spark_type(col: SourceColumn, level: str) -> T.DataType | None:
    """The Spark type for a reflected column at a reflection level; ``None``
    means "keep the type the data has" (unknown types and level ``minimal``)."""
    if level not in LEVELS:
        raise ValueError(f"level must be one of {LEVELS}")
    if level == "minimal" or col.sql_type is None:
        return None
    t = col.sql_type.lower()
    with_precision = level == "full_with_precision"
    if t in ("smallint", "tinyint", "int2", "integer", "int", "int4", "bigint", "int8"):
        if with_precision and t in ("smallint", "tinyint", "int2", "integer", "int", "int4"):
            return T.IntegerType()
        return T.LongType()
    if t in ("float", "real", "double", "double precision", "float8", "float4"):
        return T.DoubleType()
    if t in ("numeric", "decimal"):
        p = min(col.precision or 38, 38)
        return T.DecimalType(p, col.scale or 0)
    if t in ("varchar", "char", "text", "string", "uuid", "nvarchar", "clob"):
        return T.StringType()
    if t in ("boolean", "bool", "bit"):
        return T.BooleanType()
    if t in ("binary", "varbinary", "blob", "bytea"):
        return T.BinaryType()
    if t in ("timestamp", "datetime", "timestamptz"):
        return T.TimestampNTZType()
    if t == "date":
        return T.DateType()
    if t in ("time", "json", "jsonb"):
        return T.StringType()
    return None


def conform_types(df: DataFrame, columns: Sequence[SourceColumn], level: str = "full",
                  type_adapter: Callable[[SourceColumn], T.DataType | None] | None = None,
                  hints: Mapping[str, T.DataType] | None = None) -> DataFrame:
    """Cast a table to the types its source reports, in one ``select``.

    The type adapter may override a column's type or return ``None`` to keep
    the inferred one; ``hints`` are laid over everything.  Text lengths are
    kept as column metadata at ``full_with_precision``.  Casts use ``try_cast``
    so a value that does not fit becomes NULL instead of failing the job.
    """
    by_name = {c.name: c for c in columns}
    out = []
    for field in df.schema.fields:
        src = by_name.get(field.name)
        target = None
        if src is not None:
            target = type_adapter(src) if type_adapter is not None else None
            if target is None and type_adapter is None:
                target = spark_type(src, level)
        if hints and field.name in hints:
            target = hints[field.name]
        c = F.col(f"`{field.name}`")
        if target is not None and target != field.dataType:
            c = c.try_cast(target)
        meta = {}
        if src is not None and src.length and level == "full_with_precision":
            meta = {"max_length": src.length}
        out.append(c.alias(field.name, metadata=meta) if meta else c.alias(field.name))
    return df.select(*out)


def coerce_decimals(df: DataFrame, types: Mapping[str, T.DecimalType]) -> DataFrame:
    """Convert text or float values of decimal columns with a lossy cast
    (rounded half away from zero); values that are not numbers become NULL."""
    return df.select(*[F.col(f"`{c}`").try_cast(types[c]).alias(c) if c in types
                       else F.col(f"`{c}`") for c in df.columns])


def drop_untyped_null_columns(df: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Drop candidate columns that are NULL in every row of the whole table,
    keeping the other columns in order.  One aggregation counts the non-NULL
    values of all candidates at once."""
    cands = [c for c in candidates if c in df.columns]
    if not cands:
        return df
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in cands]).first().asDict()
    empty = {c for c, n in counts.items() if n == 0}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in empty])


def unwrap_json(c: Column) -> Column:
    """JSON text that arrived wrapped in an extra layer of quotes is unwrapped:
    a value that is exactly one JSON string literal becomes
    the decoded string; the text ``null`` becomes NULL; anything else is kept
    byte for byte."""
    literal = c.startswith('"') & c.endswith('"') & (F.length(c) >= 2)
    parsed = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<string>")
    decoded = F.when(F.size(parsed) == 1, parsed.getItem(0))
    return (F.when(c == F.lit("null"), F.lit(None).cast("string"))
            .when(literal, F.coalesce(decoded, c))
            .otherwise(c))


# ---------------------------------------------------------------------------
# Validation of raw JSON records against a record model.

def _object_map(js: Column) -> Column:
    """The members of a JSON object as a text map (nested values as JSON
    text); NULL when the text is not an object.  One parse per object."""
    return F.when(F.ltrim(js).startswith("{"), F.from_json(js, "map<string,string>"))


def _map_col(path: str) -> str:
    return "_obj_" + path.replace(".", "__") if path else "_obj_"


def _object_columns(dtype: T.StructType, path: str, out: list[tuple[str, Column]]):
    """One map column per object level, each parsed from its parent's map."""
    for f in dtype.fields:
        if isinstance(f.dataType, T.StructType):
            fpath = f"{path}.{f.name}" if path else f.name
            out.append((_map_col(fpath), _object_map(F.col(_map_col(path)).getItem(f.name))))
            _object_columns(f.dataType, fpath, out)
    return out


def _field_checks(dtype: T.StructType, path: str, top: bool):
    """(field path, condition that flags a violation, reason) for each field
    of the object at ``path`` (whose members are in its map column)."""
    obj = F.col(_map_col(path))
    checks = []
    for f in dtype.fields:
        fpath = f"{path}.{f.name}" if path else f.name
        present = F.coalesce(F.map_contains_key(obj, F.lit(f.name)), F.lit(False))
        value = obj.getItem(f.name)
        if not top:
            # Inside a present object every field must be present (it may be null).
            checks.append((fpath, obj.isNotNull() & ~present, "missing"))
        if isinstance(f.dataType, T.StructType):
            is_obj = F.ltrim(value).startswith("{")
            checks.append((fpath, value.isNotNull() & ~is_obj, "not an object"))
            checks.extend(_field_checks(f.dataType, fpath, False))
        elif isinstance(f.dataType, T.StringType):
            bad = value.isNotNull() & (F.ltrim(value).startswith("{") | F.ltrim(value).startswith("["))
            checks.append((fpath, bad, "not a string"))
        elif isinstance(f.dataType, T.BooleanType):
            checks.append((fpath, value.isNotNull() & ~value.isin("true", "false"), "not a boolean"))
        else:
            bad = value.isNotNull() & value.try_cast(f.dataType).isNull()
            checks.append((fpath, bad, f"not a {f.dataType.simpleString()}"))
    return checks


def validate_rows(raw: DataFrame, json_col: str, schema: T.StructType,
                  key_cols: Sequence[str]) -> DataFrame:
    """Check every raw JSON record against the model and report all violations
    as ``(key..., field, reason)`` rows.

    Top-level fields are optional; fields inside a present object must be
    present (they may be null); values must have the declared type.  Each
    JSON object of a record is parsed once into a map column (one projection
    per nesting level, so the parse is never repeated), then all checks run
    as generated expressions per row: no shuffle, no Python.
    """
    df = raw.select(*key_cols, _object_map(F.col(f"`{json_col}`")).alias(_map_col("")))
    for name, expr in _object_columns(schema, "", []):
        df = df.withColumn(name, expr)
    checks = _field_checks(schema, "", True)
    found = F.filter(F.array(*[F.when(cond, F.struct(F.lit(p).alias("field"), F.lit(r).alias("reason")))
                               for p, cond, r in checks]), lambda x: x.isNotNull())
    return (df.select(*key_cols, F.explode(found).alias("v"))
            .select(*key_cols, "v.field", "v.reason"))


def raise_on_violations(violations: DataFrame, sample: int = 20) -> None:
    """Fail once, naming up to ``sample`` violations and the total count."""
    total = violations.count()
    if total:
        shown = [r.asDict() for r in violations.limit(sample).collect()]
        raise ValueError(f"{total} validation errors, first {len(shown)}: {shown}")


# ---------------------------------------------------------------------------
# Schema contracts.

CONTRACT_MODES = ("evolve", "freeze", "discard_row", "discard_value")


def apply_contract(batch: DataFrame, known: T.StructType, mode: str = "evolve") -> DataFrame:
    """Decide what happens to a batch that departs from the known schema.

    ``evolve`` keeps new columns (known columns first, the schema grows);
    ``freeze`` raises on any new column or type change; ``discard_row`` drops
    rows that carry a value in a new column or a value that does not fit its
    known type; ``discard_value`` drops new columns and sets values that do
    not fit their known type to NULL.  Known columns missing from the batch
    read as NULL.
    """
    if mode not in CONTRACT_MODES:
        raise ValueError(f"mode must be one of {CONTRACT_MODES}")
    known_names = [f.name for f in known.fields]
    new_cols = [c for c in batch.columns if c not in known_names]
    changed = [f for f in known.fields if f.name in batch.columns
               and batch.schema[f.name].dataType != f.dataType]
    if mode == "freeze" and (new_cols or changed):
        raise ValueError(f"schema is frozen: new columns {new_cols}, "
                         f"changed types {[f.name for f in changed]}")

    def fitted(f: T.StructField) -> Column:
        if f.name not in batch.columns:
            return F.lit(None).cast(f.dataType).alias(f.name)
        c = F.col(f"`{f.name}`")
        return (c.try_cast(f.dataType) if batch.schema[f.name].dataType != f.dataType else c).alias(f.name)

    if mode == "evolve":
        return batch.select(*[fitted(f) if f.name not in batch.columns or f not in changed
                              else F.col(f"`{f.name}`") for f in known.fields],
                            *[F.col(f"`{c}`") for c in new_cols])
    out = batch
    if mode == "discard_row":
        cond = F.lit(True)
        for c in new_cols:
            cond = cond & F.col(f"`{c}`").isNull()
        for f in changed:
            c = F.col(f"`{f.name}`")
            cond = cond & (c.isNull() | c.try_cast(f.dataType).isNotNull())
        out = out.where(cond)
    return out.select(*[fitted(f) for f in known.fields])
