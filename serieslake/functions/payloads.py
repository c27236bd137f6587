"""Payload parsing. A payload is the JSON array of records that the service returns for one series and year."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    concat,
    flatten,
    forall,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    map_values,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

RECORD_SCHEMA = StructType(
    [StructField("data", StringType()), StructField("valor", StringType())]
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
NUMBER_FIELD_REGEX = r'("(?:data|valor)"\s*+:\s*+)(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,}])'
STRING_TOKEN_REGEX = r'"((?:[^"\\]++|\\.)*+)"'


def parse_payload(text: Column) -> Column:
    """Parse `text` into records. Return null unless the entire text is a single JSON array of objects."""
    return _parse_array_strict(text, RECORD_SCHEMA)


def parse_payload_verbatim(text: Column) -> Column:
    """Like `parse_payload`, but preserve the formatting of JSON numbers: 0.00030 does not become 3.0E-4."""
    return _evaluate_once(
        regexp_replace(text, NUMBER_FIELD_REGEX, '$1"$2"'), parse_payload
    )


def count_records(text: Column) -> Column:
    """Count the records that `parse_payload` would return, without materializing any fields."""
    return array_size(_parse_array_strict(text, StructType())).cast("long")


def field_types(text: Column) -> Column:
    """Return one (field_name, json_type) struct for each field of each record in a valid payload.

    The number 1 and the string "1" are identical once parsed as strings, so JSON strings are first prefixed with `s`.
    """
    records = from_json(
        regexp_replace(text, STRING_TOKEN_REGEX, '"s$1"'), "array<map<string,string>>"
    )

    def describe_field(field: Column) -> Column:
        first_char = field["value"].substr(1, 1)
        json_type = (
            when(first_char == "s", "string")
            .when(first_char.isNull(), "null")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return struct(
            substr(field["key"], lit(2)).alias("field_name"),
            json_type.alias("json_type"),
        )

    def describe_record(record: Column) -> Column:
        return array_distinct(transform(map_entries(record), describe_field))

    return flatten(transform(records, describe_record))


def _parse_array_strict(text: Column, record_schema: StructType) -> Column:
    """Parse `text` as exactly one JSON array of objects, or return null.

    Plain `from_json` accepts a single object as an array, ignores trailing text and suppresses some errors, so the
    text is parsed inside an envelope, `{"parts": {"<hash": text, "hash>": []}}`. The parser finds exactly these two
    keys only if the text is a single value, and it also reports suppressed errors when the root is an object.
    """
    text_hash = xxhash64(text).cast("string")
    start_key = concat(lit("<"), text_hash)
    end_key = concat(text_hash, lit(">"))
    envelope = concat(
        lit('{"parts":{"'),
        start_key,
        lit('":'),
        text,
        lit(',"'),
        end_key,
        lit('":[]}}'),
    )
    schema = (
        StructType()
        .add("parts", MapType(StringType(), ArrayType(record_schema)))
        .add("damage", StringType())
    )

    def unwrap(parsed: Column) -> Column:
        records = get(map_values(parsed["parts"]), 0)
        is_single_array = parsed["damage"].isNull() & (
            map_keys(parsed["parts"]) == array(start_key, end_key)
        )
        return when(
            is_single_array & forall(records, lambda record: record.isNotNull()),
            records,
        )

    return _evaluate_once(
        from_json(
            envelope,
            schema,
            STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "damage"},
        ),
        unwrap,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once no matter how often `func` references it."""
    return transform(array(value), func)[0]
