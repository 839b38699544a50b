"""Extract values from a JSON string column. Input that is not strictly valid JSON yields null."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    get_json_object,
    isnotnull,
    lit,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from quayside.functions.reuse import let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_PATTERN = r'"((?>[^"\\]+|\\.)*+)"'
_STRING_MARKER = "_"

# These patterns skip whole strings and other tokens to match the next number (or the next number or null).
_UP_TO_NUMBER = r'\G((?>"(?>[^"\\]+|\\.)*+"|[^"0-9-]++)*+)([0-9-][0-9.eE+-]*+)'
_UP_TO_NUMBER_OR_NULL = (
    r'\G((?>"(?>[^"\\]+|\\.)*+"|[^"n0-9-]++)*+)(null|[0-9-][0-9.eE+-]*+)'
)

_PATH = re.compile(r"\$(\.[^.\[*\s][^.\[]*|\[[0-9]+])*")


def is_blank_json(text: Column) -> Column:
    """Check whether the text is empty or contains only JSON whitespace."""
    return ~text.rlike(r"[^ \t\r\n]")


def _starts_with_object(text: Column) -> Column:
    return text.rlike(r"\A[ \t\r\n]*+\{")


def is_json(text: Column) -> Column:
    """Check whether the entire text is exactly one JSON value. Never returns null.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the text is wrapped in
    an array with its own hash appended as a sentinel, which must parse as the second and last element.
    """
    sentinel = xxhash64(text).cast("string")
    values = from_json(
        concat(lit("["), text, lit(","), sentinel, lit("]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.slice(values, 2, 2).eqNullSafe(array(sentinel))


def is_json_object(text: Column) -> Column:
    """Check whether the entire text is exactly one JSON object. Never returns null."""
    return _starts_with_object(text) & is_json(text)


def json_values(text: Column, paths: Mapping[str, str]) -> Column:
    """Extract a struct with one field per named JSON path, such as ``$.address.city`` or ``$.interests[0]``.

    Strings are decoded; other values are returned as compact JSON, with numbers exactly as written. A field is
    null for a JSON null, a missing key or element, or a type mismatch along the path.
    Keys are case-sensitive. The struct is null unless the text is a JSON object.
    """
    if invalid_paths := [path for path in paths.values() if not _PATH.fullmatch(path)]:
        raise ValueError(
            f"expected $ followed by steps like .member or [0], got {invalid_paths[0]!r}"
        )
    marker = _number_marker(text)

    def extract_value(document: Column, path: str) -> Column:
        raw_value = get_json_object(document, path)
        return let(
            raw_value,
            lambda value: when(
                value != concat(marker, lit("<null>"), marker),
                _unquote_tokens(value, marker),
            ),
        )

    def build_struct(document: Column) -> Column:
        return struct(
            *(extract_value(document, path).alias(name) for name, path in paths.items())
        )

    return when(
        is_json_object(text),
        let(_quote_tokens(text, _UP_TO_NUMBER_OR_NULL, marker), build_struct),
    )


def json_members(text: Column, names: Sequence[str]) -> Column:
    """Extract the named top-level fields into a struct using ``json_values``."""
    return json_values(text, {name: f"$.{name}" for name in names})


def _number_marker(text: Column) -> Column:
    """Build a marker from the input's hash, so the input cannot be crafted to contain it."""
    return concat(lit("#"), F.hex(xxhash64(text)))


def _quote_tokens(text: Column, token_pattern: str, marker: Column) -> Column:
    """Wrap tokens in marker-delimited strings so that Spark's parsers do not round or reformat numbers."""
    return regexp_replace(
        text,
        lit(token_pattern),
        concat(lit('$1"'), marker, lit("<$2>"), marker, lit('"')),
    )


def _unquote_tokens(text: Column, marker: Column) -> Column:
    for prefix, suffix in (('"', "<"), (">", '"'), ("", "<"), (">", "")):
        text = replace(text, concat(lit(prefix), marker, lit(suffix)))
    return text


def _as_array(text: Column) -> Column:
    return when(_starts_with_object(text), concat(lit("["), text, lit("]"))).otherwise(
        text
    )


def json_record_count(text: Column) -> Column:
    """Count the records in a document: 1 for an object, the length for an array of only objects, otherwise null.

    As in ``is_json``, a trailing sentinel verifies that the parser consumed the entire text. Object fields are
    validated but not materialized, which is much cheaper than loading them.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(
        lit("["), _as_array(text), lit(',[{"_closing":'), sentinel, lit("}]]")
    )

    def count_objects(arrays: Column) -> Column:
        objects = get(arrays, 0)
        count = array_size(objects).cast("bigint")
        is_fully_parsed = (array_size(arrays) == 2) & (
            get(arrays, 1)["_closing"] == array(sentinel)
        )
        return when(
            is_fully_parsed
            & forall(objects, isnotnull)
            & ((count == 1) | ~_starts_with_object(text)),
            count,
        )

    return let(
        from_json(
            wrapped, "array<array<struct<_closing string>>>", _STRICT_JSON_OPTIONS
        ),
        count_objects,
    )


def json_records(text: Column, schema: StructType) -> Column:
    """Parse a valid document (one object or an array of objects) into an array of records matching ``schema``.

    A type mismatch at any depth nulls only that field, and numbers in string fields are preserved as written.
    ``from_json`` alone would also lose the sibling fields, so the document is parsed as a variant first.
    Variants reject objects with duplicate keys; only those documents fall back to level-by-level parsing.
    """
    records_schema = ArrayType(schema)
    variant_schema = _with_variant_leaves(records_schema)

    def parse_document(document: Column) -> Column:
        marked_json = regexp_replace(document, _STRING_PATTERN, f'"{_STRING_MARKER}$1"')
        return coalesce(
            try_parse_json(document).try_cast(variant_schema),
            _parse_by_level(marked_json, variant_schema),
        )

    def parse_and_cast(marker: Column) -> Column:
        return _cast_variant(
            let(_quote_tokens(_as_array(text), _UP_TO_NUMBER, marker), parse_document),
            records_schema,
            marker,
        )

    return let(_number_marker(text), parse_and_cast)


def _parse_by_level(text: Column, data_type: DataType) -> Column:
    """Parse JSON one level at a time. Strings must have a marker prefix to distinguish them from nested JSON."""

    def parse_fields(raw_struct: Column) -> Column:
        fields = [
            _parse_by_level(raw_struct[_STRING_MARKER + f.name], f.dataType).alias(
                f.name
            )
            for f in data_type
        ]
        return when(raw_struct.isNotNull(), struct(*fields))

    match data_type:
        case ArrayType():
            elements = from_json(when(text.startswith("["), text), "array<string>")
            return transform(
                elements,
                lambda element: _parse_by_level(element, data_type.elementType),
            )
        case StructType():
            raw_schema = StructType(
                [
                    StructField(_STRING_MARKER + name, StringType())
                    for name in data_type.names
                ]
            )
            return let(
                from_json(when(text.startswith("{"), text), raw_schema), parse_fields
            )
    string_variant = substr(text, lit(2)).cast("variant")
    return when(text.startswith(_STRING_MARKER), string_variant).otherwise(
        try_parse_json(text)
    )


def _with_variant_leaves(data_type: DataType) -> DataType:
    match data_type:
        case ArrayType():
            return ArrayType(_with_variant_leaves(data_type.elementType))
        case StructType():
            return StructType(
                [
                    StructField(f.name, _with_variant_leaves(f.dataType))
                    for f in data_type
                ]
            )
    return VariantType()


def _cast_variant(value: Column, data_type: DataType, marker: Column) -> Column:
    match data_type:
        case ArrayType():
            return transform(
                value,
                lambda element: _cast_variant(element, data_type.elementType, marker),
            )
        case StructType():
            fields = [
                _cast_variant(value[field.name], field.dataType, marker).alias(
                    field.name
                )
                for field in data_type
            ]
            return when(value.isNotNull(), struct(*fields))
        case StringType() | IntegralType() | FractionalType():
            string_value = when(
                schema_of_variant(value) == "STRING", value.try_cast("string")
            )
            return let(
                string_value, lambda text: _cast_marked_string(text, data_type, marker)
            )
    # Delegate dates, maps and other types to Spark's JSON parser, which already handles their formats.
    wrapped = concat(
        lit('{"value":'), _unquote_tokens(to_json(value), marker), lit("}")
    )
    return from_json(wrapped, StructType([StructField("value", data_type)]))["value"]


def _cast_marked_string(text: Column, data_type: DataType, marker: Column) -> Column:
    number = when(
        text.startswith(marker), substring_index(substring_index(text, "<", -1), ">", 1)
    )
    return (
        coalesce(number, text)
        if isinstance(data_type, StringType)
        else number.try_cast(data_type)
    )
