"""Normalize null and nested values in typed records. None of these transformations shuffle."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from afterimage.functions.times import timestamp_ntz_lit


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls with a default per column. Unlike `fillna`, this leaves NaN unchanged."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
    )


def default_struct(df: DataFrame, column: str) -> DataFrame:
    """Replace a null struct with a struct of nulls."""
    struct_type = df.schema[column].dataType
    default = F.struct(
        *[F.lit(None).cast(field.dataType).alias(field.name) for field in struct_type]
    )
    return df.withColumn(column, F.coalesce(column, default))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every top-level floating-point column."""
    float_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    return df.withColumns(
        {name: F.when(~F.isnan(name), F.col(name)) for name in float_cols}
    )


def encode_json(df: DataFrame, column: str) -> DataFrame:
    """Serialize a struct column to a JSON string. Null fields are omitted and a null struct stays null."""
    return df.withColumn(column, F.to_json(column))


def stamp_load_time(
    df: DataFrame, column: str, loaded_at: Column | datetime | None = None
) -> DataFrame:
    """Add a load timestamp. Defaults to the current time, captured once so that task retries use the same value."""
    load_ts = (
        loaded_at
        if isinstance(loaded_at, Column)
        else timestamp_ntz_lit(loaded_at or datetime.now())
    )
    return df.withColumn(column, load_ts)
