"""Parse JSON bodies that may be malformed or may not match the expected schema."""

import secrets
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

from adledger.schemas import struct

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "refused",
}

# JSON key that marks the start and end of a body's wrapper. It is random so no body can spoof it.
_SENTINEL = f"frame_{secrets.token_hex(8)}"


def with_computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column via a generator so the optimizer does not inline it into downstream filters."""
    return rows.withColumn(name, F.explode(F.array(value)))


def parse_json_bodies(rows: DataFrame, schema: StructType) -> DataFrame:
    """Parse the `body` column, replacing it with `well_formed` and `document`.

    `well_formed` is true if the body is exactly one standard JSON value. In `document`, a field
    whose type does not match `schema` is null, and the other fields are unaffected.

    `from_json` handles bodies that match the schema. It cannot distinguish malformed JSON from a
    schema mismatch, so the few bodies it rejects are reparsed as VARIANT. Both parsers ignore text
    after the first value, so the body is wrapped as `[body, sentinel]` to detect trailing text.

    For duplicate keys, the last value is used. VARIANT supports this only through a session
    config, which this function enables as a side effect.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped_body = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), "body", F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    frame_type = ArrayType(StructType([*schema, StructField(_SENTINEL, BooleanType())]))
    wrapper_schema = struct(**{_SENTINEL: frame_type}, refused=StringType())
    strict_parse = F.from_json(wrapped_body, wrapper_schema, _STRICT_JSON_OPTIONS)
    fallback_parse = F.try_variant_get(
        F.try_parse_json(wrapped_body), f"$.{_SENTINEL}", frame_type.simpleString()
    )
    frame = F.when(F.isnull("attempt.refused"), F.col("attempt")[_SENTINEL]).otherwise(
        fallback_parse
    )
    is_well_formed = F.get("frame", 1)[_SENTINEL].isNotNull()
    return (
        rows.transform(with_computed_once, "attempt", strict_parse)
        .withColumn("frame", frame)
        .withColumns(
            {
                "well_formed": is_well_formed,
                "document": F.when(is_well_formed, F.get("frame", 0)),
            }
        )
        .drop("body", "attempt", "frame")
    )


def prune_schema(schema: StructType, paths: Collection[str]) -> StructType:
    """Prune a schema to the given dotted paths so that the parser skips all other fields."""
    selected_fields = {}
    for field in schema:
        prefix = f"{field.name}."
        nested_paths = [
            path.removeprefix(prefix) for path in paths if path.startswith(prefix)
        ]
        if field.name in paths:
            selected_fields[field.name] = field.dataType
        elif nested_paths:
            selected_fields[field.name] = prune_schema(field.dataType, nested_paths)
    return struct(**selected_fields)
