"""Serialize any query result as CSV, preserving nested types and nulls versus empty strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    CalendarIntervalType,
    DataType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from nightmiles.sources.writers import TIMESTAMP_OPTIONS, read_csv, write_csv

# Null is written as \N. Strings that look like this marker are escaped with an extra backslash.
_NULL_VALUE = r"\N"
_NESTED_TYPES = (ArrayType, MapType, StructType)
_STRING_CAST_TYPES = (NullType, CalendarIntervalType)


def write_result(df: DataFrame, path: str) -> None:
    """Write CSV with nested values as JSON, binary as hex, and duplicate column names numbered."""
    positional_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    encoded_df = positional_df.select(
        [_encode_column(F.col(f.name), f.dataType) for f in positional_df.schema]
    )
    write_csv(
        encoded_df.toDF(*_make_unique_headers(df.columns)),
        path,
        nullValue=_NULL_VALUE,
        emptyValue="",
    )


def read_result(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_result` output. Untyped nulls and calendar intervals are read as strings."""
    csv_schema = StructType()
    for header, field in zip(_make_unique_headers(schema.names), schema):
        is_string_encoded = isinstance(
            field.dataType,
            (*_NESTED_TYPES, *_STRING_CAST_TYPES, VariantType, BinaryType),
        )
        csv_schema.add(header, StringType() if is_string_encoded else field.dataType)
    encoded_df = read_csv(
        spark, path, csv_schema, nullValue=_NULL_VALUE, multiLine=True
    )
    encoded_df = encoded_df.toDF(*(f"c{i}" for i in range(len(schema))))
    decoded_columns = (
        _decode_column(F.col(name), field.dataType)
        for name, field in zip(encoded_df.columns, schema)
    )
    return encoded_df.select(*decoded_columns).toDF(*schema.names)


def _make_unique_headers(names: list[str]) -> list[str]:
    headers: dict[str, str] = {}
    for name in names:
        header, suffix = name or "column", 1
        while header.lower() in headers:
            suffix += 1
            header = f"{name}_{suffix}"
        headers[header.lower()] = header
    return list(headers.values())


def _encode_column(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (*_NESTED_TYPES, VariantType)):
        return F.to_json(
            column.cast(_to_json_compatible_type(data_type, text_keys=True)),
            TIMESTAMP_OPTIONS,
        )
    if isinstance(data_type, BinaryType):
        return F.hex(column)
    if isinstance(data_type, StringType):
        return F.when(
            column.rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), column)
        ).otherwise(column)
    return (
        column.cast("string") if isinstance(data_type, _STRING_CAST_TYPES) else column
    )


def _decode_column(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, _NESTED_TYPES):
        parsed = F.from_json(
            column,
            _to_json_compatible_type(data_type, text_keys=True),
            TIMESTAMP_OPTIONS,
        )
        return parsed.cast(_to_json_compatible_type(data_type, text_keys=False))
    if isinstance(data_type, VariantType):
        return F.parse_json(column)
    if isinstance(data_type, BinaryType):
        return F.unhex(column)
    if isinstance(data_type, StringType):
        return F.when(
            column.rlike(r"\A\\\\+N\z"), F.substr(column, F.lit(2))
        ).otherwise(column)
    return column


def _to_json_compatible_type(data_type: DataType, text_keys: bool) -> DataType:
    """Use strings for types that cannot be parsed from JSON, and for map keys if ``text_keys``."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_json_compatible_type(data_type.elementType, text_keys))
    if isinstance(data_type, MapType):
        key_type = (
            StringType()
            if text_keys
            else _to_json_compatible_type(data_type.keyType, text_keys)
        )
        return MapType(
            key_type, _to_json_compatible_type(data_type.valueType, text_keys)
        )
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(f.name, _to_json_compatible_type(f.dataType, text_keys))
                for f in data_type
            ]
        )
    return StringType() if isinstance(data_type, _STRING_CAST_TYPES) else data_type
