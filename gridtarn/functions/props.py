"""Expressions for parsing the JSON properties of a trace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtarn.functions.columns import column

# JSON allows duplicate keys, but without this setting a variant that contains them breaks the parser.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: str | Column) -> Column:
    """Return whether a string is exactly one valid JSON object.

    Spark's parser ignores anything after the first value, so the text is wrapped in an array, followed by a
    sentinel containing its hash. The sentinel is the second element only if the text is one complete object.
    """
    text = column(text)
    text_hash = F.xxhash64(text)
    json_array = F.concat(
        F.lit("["),
        text,
        F.lit(',{"_text_hash":'),
        text_hash.cast("string"),
        F.lit("}]"),
    )
    second_element = F.get(
        F.from_json(json_array, "array<struct<_text_hash:bigint>>", _STRICT_JSON), 1
    )
    return F.ltrim(text, F.lit(" \t\r\n")).startswith("{") & second_element[
        "_text_hash"
    ].eqNullSafe(text_hash)


def parse_json_fields(text: str | Column, schema: str) -> Column:
    """Parse selected JSON fields into a struct. A type mismatch nulls only the affected field."""
    return F.from_json(column(text), schema, _STRICT_JSON)


def json_string(field: Column) -> Column:
    """Return a ``variant`` field's value only if it is a JSON string. Parsing as ``string`` would accept any type."""
    return F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))


def error_signature(message: Column) -> Column:
    """Return the first line of a message with each number replaced by ``#``."""
    return F.regexp_replace(F.substring_index(message, "\n", 1), "[0-9]+", "#")
