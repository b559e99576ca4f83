"""Parse untrusted JSON payloads. Malformed input yields nulls and never raises an error."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    map_keys,
    regexp_replace,
    substr,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from tideway.functions.evaluation import evaluate_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A random field name, so that a payload can't spoof the sentinel.
_END_SENTINEL = f"_{secrets.token_hex(8)}"

# Matches a JSON string literal and captures its content.
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
# Maps a value's first character to its JSON type, after strings have been prefixed with "s".
_TYPE_BY_FIRST_CHARACTER = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def with_json_fields(
    df: DataFrame, payload_col: str, field_names: Sequence[str]
) -> DataFrame:
    """Add the given top-level fields of a binary payload as string columns, plus ``is_object``.

    Strings are returned unchanged and other values as JSON text. A field is null if it is missing
    or JSON null, or if the payload isn't a well-formed UTF-8 JSON object.
    """
    schema = StructType(
        [StructField(name, StringType()) for name in (*field_names, _END_SENTINEL)]
    )
    parsed = col("_object")
    return (
        _with_parsed_object(df, _decode_utf8(payload_col), schema)
        .withColumns(
            {
                "is_object": parsed.isNotNull(),
                **{name: parsed[name] for name in field_names},
            }
        )
        .drop("_object")
    )


def explode_json_types(df: DataFrame, payload_col: str) -> DataFrame:
    """Return one row per top-level ``field`` of each well-formed object, with its ``json_type``.

    A duplicate key in a payload is listed once, with the type of its first value. The variant type
    isn't used because it rejects payloads with duplicate keys at any depth.
    """
    # Prefix every string literal to distinguish "1" from 1 once all values are parsed as strings.
    tagged_json = regexp_replace(
        _decode_utf8(payload_col), _JSON_STRING_PATTERN, '"s$1"'
    )
    value = col("_object")[col("_name")]
    json_type = when(value.isNull(), "null")
    for first_char, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        json_type = json_type.when(value.startswith(first_char), type_name)

    return (
        _with_parsed_object(df, tagged_json, MapType(StringType(), StringType()))
        .withColumn("_name", explode(array_distinct(map_keys("_object"))))
        .select(
            *df.columns,
            substr("_name", lit(2)).alias("field"),
            json_type.otherwise("number").alias("json_type"),
        )
    )


def _decode_utf8(payload_col: str) -> Column:
    return try_validate_utf8(col(payload_col).cast("string"))


def _with_parsed_object(
    df: DataFrame, text: Column, schema: StructType | MapType
) -> DataFrame:
    """Add ``_object``, which is null unless ``text`` is exactly one well-formed JSON object.

    Spark's JSON functions ignore trailing content, so the text is wrapped in an array ending with a
    sentinel. The sentinel is the second element only if exactly one well-formed value precedes it.
    """
    wrapped_json = concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":""}}]'))
    values = col("_values")
    is_single_value = (array_size(values) == 2) & get(values, 1)[
        _END_SENTINEL
    ].isNotNull()
    return (
        df.withColumn(
            "_values",
            evaluate_once(
                from_json(wrapped_json, ArrayType(schema), _STRICT_JSON_OPTIONS)
            ),
        )
        .withColumn("_object", when(is_single_value, get(values, 0)))
        .drop("_values")
    )
