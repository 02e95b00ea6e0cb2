"""Lossless CSV export and import in a format compatible with other tools.

The dialect is RFC 4180 in UTF-8, with a header row, embedded quotes doubled, and newlines and whitespace preserved.
Null is an empty field and the empty string is ``""``, so no string value is reserved. Arrays, maps and structs are
serialized as JSON, binary values as Base64, and timestamps with microsecond precision.

A table with a single string column is the exception, because a null would be a blank line. It needs a
``null_marker`` sentinel string to distinguish null from the empty string.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from gridtarn.functions.columns import MICROSECOND_FORMATS, column
from gridtarn.sources.publishing import ROOT_PATHS, LiveFolder
from gridtarn.sources.storage import without_globs

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **MICROSECOND_FORMATS,
}
_NESTED_TYPES = (ArrayType, MapType, StructType)


def write_csv(df: DataFrame, path: str, null_marker: str | None = None) -> None:
    """Write ``df`` as a directory of CSV files, one per task. Any previous export is kept until this one completes.

    The export fails if any value equals ``null_marker``.
    """
    options, cols = dict(_CSV_OPTIONS), list(map(_encode_csv_field, df.schema))
    if null_marker:
        options["nullValue"] = null_marker
        collision_error = F.raise_error(f"a value equals the null marker {null_marker}")
        cols = [
            F.when(col.cast("string") == null_marker, collision_error).otherwise(col)
            for col in cols
        ]
    elif len(cols) == 1:
        # With a single column, a null would be a blank line, which CSV readers skip. Quoting it preserves the row.
        options["nullValue"] = '""'
    encoded_df = df.select(*cols).toDF(*df.columns)
    writer = encoded_df.write.options(**options).mode("append")
    LiveFolder(df.sparkSession, path).publish(writer.csv, replacing=ROOT_PATHS)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, null_marker: str | None = None
) -> DataFrame:
    """Read a CSV export and decode it to ``schema``, failing on a header mismatch or malformed record."""
    encoded_types = (*_NESTED_TYPES, BinaryType)
    csv_fields = [
        StructField(
            f.name,
            StringType() if isinstance(f.dataType, encoded_types) else f.dataType,
        )
        for f in schema
    ]
    # By default Spark also reads "" as null. With a marker that never occurs in the data, only empty fields are null.
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        nullValue=null_marker or uuid.uuid4().hex,
    )
    if len(csv_fields) == 1 and schema[0].dataType != StringType() and not null_marker:
        reader = reader.option("nullValue", "")
    encoded_df = reader.schema(StructType(csv_fields)).csv(without_globs(path))
    return encoded_df.select(
        *(_decode_csv_field(field).alias(field.name) for field in schema)
    )


def read_header(spark: SparkSession, path: str) -> str:
    """Return the header line of a CSV export."""
    return spark.read.text(without_globs(path)).first().value


def _encode_csv_field(field: StructField) -> Column:
    col = column(field.name)
    if isinstance(field.dataType, _NESTED_TYPES):
        return F.to_json(col, {**MICROSECOND_FORMATS, "ignoreNullFields": "false"})
    return F.base64(col) if isinstance(field.dataType, BinaryType) else col


def _decode_csv_field(field: StructField) -> Column:
    col = column(field.name)
    if isinstance(field.dataType, _NESTED_TYPES):
        nullable_type = StructType([field]).toNullable()[0].dataType
        return F.from_json(
            col, _with_string_map_keys(nullable_type), MICROSECOND_FORMATS
        ).cast(nullable_type)
    return F.unbase64(col) if isinstance(field.dataType, BinaryType) else col


def _with_string_map_keys(data_type: DataType) -> DataType:
    """Recursively replace map key types with ``StringType``, since JSON object keys are always strings."""
    if isinstance(data_type, MapType):
        return MapType(StringType(), _with_string_map_keys(data_type.valueType))
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_string_map_keys(data_type.elementType))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_string_map_keys(field.dataType))
                for field in data_type
            ]
        )
    return data_type
