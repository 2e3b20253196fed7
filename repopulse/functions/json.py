"""Validation and typing of archive lines.

Each line is parsed once into a VARIANT; its reason code, its event type
and its typed record all come from that one parse, inside whole-stage code
generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, IntegerType, LongType, StringType, StructType, TimestampType

from repopulse import schemas

# Reasons a line cannot be loaded, checked in this order.
BLANK = "blank"
MALFORMED = "malformed"
NO_TYPE = "no_type"
NULL_TYPE = "null_type"
BAD_FIELD = "bad_field"
REASONS = [BLANK, MALFORMED, NO_TYPE, NULL_TYPE, BAD_FIELD]

# Reasons that make a whole file unloadable.  Blank lines and ``"type": null``
# records are skipped quietly instead.
FATAL_REASONS = [MALFORMED, NO_TYPE, BAD_FIELD]

# Fields of the nested event records that are loaded, by JSON path.
SCHEMA_PATHS = [
    "id", "type", "created_at", "payload",
    "repo.id", "repo.name", "org.id", "org.login", "actor.id", "actor.login",
]
NESTED_RECORDS = ["repo", "org", "actor"]

# A date and a time of day, as in 2020-03-01T05:00:00Z.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"


def parsed(line: str | Column = "line") -> Column:
    """The line as a VARIANT, NULL when it is not exactly one JSON value.

    The JSON parser stops after the first value and ignores what follows.
    The line is therefore parsed as the first element of an array whose
    second is the line's own hash: text after the value breaks the array or
    moves the hash.  Of a repeated key the last value counts.
    """
    line = _col(line)
    mark = F.xxhash64(line)
    pair = F.try_parse_json(F.concat(F.lit("["), line, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(pair, "$[1]", "bigint") == mark, F.try_variant_get(pair, "$[0]", "variant"))


def _field(v: Column, path: str) -> Column:
    return F.try_variant_get(v, f"$.{path}", "variant")


def _kind(v: Column, path: str) -> Column:
    """Schema name of a present, non-null field; NULL when missing or null."""
    value = _field(v, path)
    return F.when(value.isNotNull() & ~F.is_variant_null(value), F.schema_of_variant(value))


def is_blank(line: str | Column = "line") -> Column:
    """Empty or white space only."""
    return _col(line).rlike(r"^\s*$")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _misfits(v: Column, path: str, kind: DataType, text_only: bool = False) -> list[Column]:
    """Conditions under which a present value cannot be loaded as ``kind``.

    With ``text_only``, a text field takes JSON strings alone.
    """
    found = _kind(v, path)
    if isinstance(kind, StructType):
        inner = [c for f in kind.fields for c in _misfits(v, f"{path}.{f.name}", f.dataType, text_only)]
        return [~found.startswith("OBJECT"), *inner]
    if isinstance(kind, StringType):
        # Any JSON value has a text form, but an event id must be text itself.
        return [found != "STRING"] if text_only or path == "id" else []
    if isinstance(kind, BooleanType):
        return [found != "BOOLEAN"]
    unreadable = found.isNotNull() & F.try_variant_get(v, f"$.{path}", kind.simpleString()).isNull()
    if isinstance(kind, TimestampType):
        text = F.try_variant_get(v, f"$.{path}", "string")
        return [found != "STRING", ~text.rlike(ISO_TIMESTAMP), unreadable]
    if isinstance(kind, (LongType, IntegerType)):
        return [found != "BIGINT", unreadable]
    return [unreadable]


def has_bad_field(v: str | Column, schema: StructType = schemas.EVENT) -> Column:
    """Whether a field of the parsed record does not fit ``schema``."""
    misfits = [c for f in schema.fields for c in _misfits(_col(v), f.name, f.dataType)]
    return F.coalesce(F.greatest(F.lit(False), *misfits), F.lit(False))


def _added(schema: StructType, earlier: StructType, prefix: str = "") -> list[tuple[str, DataType]]:
    """Paths and types of the fields that ``schema`` has and ``earlier`` lacks."""
    fields = []
    for f in schema.fields:
        if f.name not in earlier.fieldNames():
            fields.append((prefix + f.name, f.dataType))
        elif isinstance(f.dataType, StructType):
            fields += _added(f.dataType, earlier[f.name].dataType, f"{prefix}{f.name}.")
    return fields


def added_field_misfits(v: str | Column, schema: StructType, earlier: StructType = schemas.EVENT) -> Column:
    """Whether a field that ``schema`` adds to ``earlier`` holds a value of another JSON type."""
    misfits = [c for path, kind in _added(schema, earlier) for c in _misfits(_col(v), path, kind, text_only=True)]
    return F.coalesce(F.greatest(F.lit(False), F.lit(False), *misfits), F.lit(False))


def reason(
    line: str | Column = "line", v: str | Column | None = None, schema: StructType = schemas.EVENT
) -> Column:
    """Why a line cannot be loaded, or NULL when it is clean.

    ``v`` is the line already parsed by :func:`parsed`; pass it when the
    caller projects the parse once and reuses it.
    """
    line = _col(line)
    v = parsed(line) if v is None else _col(v)
    type_value = _field(v, "type")
    return (
        F.when(is_blank(line), F.lit(BLANK))
        .when(v.isNull() | ~line.rlike(r"^\s*\{"), F.lit(MALFORMED))
        .when(type_value.isNull(), F.lit(NO_TYPE))
        .when(F.is_variant_null(type_value), F.lit(NULL_TYPE))
        .when(has_bad_field(v, schema), F.lit(BAD_FIELD))
    )


def event_type(line: str | Column = "line", v: str | Column | None = None) -> Column:
    """Top-level ``type`` of a record as text; NULL when missing or null."""
    v = parsed(line) if v is None else _col(v)
    return F.try_variant_get(v, "$.type", "string")


def typed_event(
    line: str | Column = "line", v: str | Column | None = None, schema: StructType = schemas.EVENT
) -> list[Column]:
    """The columns of ``schema`` for a clean line.

    Fields outside the schema are ignored; ``payload`` is the record's payload
    re-serialised as JSON text (equal as a JSON value).
    """
    v = parsed(line) if v is None else _col(v)
    plain = StructType([f for f in schema.fields if f.name != "payload"])
    record = F.variant_get(v, "$", plain.simpleString())
    payload = F.try_variant_get(v, "$.payload", "variant")
    text = F.when(payload.isNotNull() & ~F.is_variant_null(payload), F.to_json(payload))
    return [(text if f.name == "payload" else record[f.name]).alias(f.name) for f in schema.fields]


def json_field(payload: str | Column, path: str, kind: str) -> Column:
    """A payload field of an exact JSON kind ('STRING', 'BIGINT', ...), else NULL."""
    v = F.try_parse_json(payload)
    value = F.try_variant_get(v, f"$.{path}", "variant")
    target = {"STRING": "string", "BIGINT": "bigint"}[kind]
    return F.when(
        value.isNotNull() & ~F.is_variant_null(value) & (F.schema_of_variant(value) == kind),
        F.variant_get(value, "$", target),
    )
