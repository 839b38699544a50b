"""The paths and types that occur in JSON documents, as a table rather than as one merged schema."""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    explode,
    get,
    left,
    sort_array,
    when,
)

from quayside.functions.arrays import string_array_literal
from quayside.scratch import materialize

_JSON_TYPE_NAMES = {
    dict: "struct",
    list: "array",
    bool: "boolean",
    int: "bigint",
    float: "double",
    str: "string",
}
_PATH_OCCURRENCE_SCHEMA = pa.schema(
    {
        "group": pa.string(),
        "path": pa.string(),
        "above": pa.list_(pa.int32()),
        "kind": pa.string(),
    }
)


def infer_path_types(documents: DataFrame, text: str, by: str) -> DataFrame:
    """The ``inferred_type`` of every ``path``, such as ``laureates[].id``, per value of the text column ``by``.

    Each document must be a valid object or array of objects. Whole and fractional numbers together are "double".
    Any other mix of kinds, and a path that is always null, is "string", and hides the paths below it.
    """
    sightings = materialize(
        _extract_path_types(documents.select(by, text)).distinct(), "json-paths"
    )
    kinds = sort_array(collect_set("kind"))
    inferred = (
        when(array_size(kinds) == 1, get(kinds, 0))
        .when(kinds == string_array_literal(["bigint", "double"]), "double")
        .otherwise("string")
    )
    paths = sightings.groupBy("group", "path").agg(
        inferred.alias("inferred_type"), F.min("above").alias("above")
    )
    opaque = paths.filter(col("inferred_type") == "string").select(
        "group", col("path").alias("ancestor")
    )
    ancestry = paths.withColumn("length", explode("above")).withColumn(
        "ancestor", left("path", "length")
    )
    hidden = ancestry.join(opaque, ["group", "ancestor"], "left_semi")
    return paths.join(hidden, ["group", "path"], "left_anti").select(
        col("group").alias(by), "path", "inferred_type"
    )


def _extract_path_types(documents: DataFrame) -> DataFrame:
    """Each ``kind`` of value seen at each ``path``, with the lengths of the paths ``above`` it.

    SQL cannot descend to an unknown depth. The walk is a closure, so executors need not have this package.
    """

    def whole_number(digits: str) -> int | float:
        return 0 if len(digits) <= 20 and -(2**63) <= int(digits) < 2**63 else 0.0

    def walk(text: str) -> Iterator[tuple]:
        document = json.loads(text, parse_int=whole_number)
        records = document if isinstance(document, list) else [document]
        pending = [
            (name, (), value) for record in records for name, value in record.items()
        ]
        while pending:
            path, above, value = pending.pop()
            yield path, above, _JSON_TYPE_NAMES.get(type(value))
            if isinstance(value, dict):
                pending += [
                    (f"{path}.{name}", (*above, len(path)), member)
                    for name, member in value.items()
                ]
            elif isinstance(value, list):
                pending += [
                    (f"{path}[]", (*above, len(path)), element)
                    for element in value or [None]
                ]

    def sight(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups, texts in (batch.columns for batch in batches):
            seen = {
                (group, *found)
                for group, text in zip(groups.to_pylist(), texts)
                for found in walk(text.as_py())
            }
            # JSON can spell half a surrogate pair, which UTF-8 cannot.
            rows = [
                (group, path.encode(errors="replace"), above, kind)
                for group, path, above, kind in seen
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_PATH_OCCURRENCE_SCHEMA))
            )

    return documents.mapInArrow(
        sight, "group string, path string, above array<int>, kind string"
    )
