"""Schema enforcement: conform DataFrames to a target table's schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StructField,
    StructType,
)


class SchemaMismatchError(ValueError):
    """Raised when the source is missing a column of the target schema."""


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` in the given order, dropping the rest. Raises `SchemaMismatchError` if any is missing."""
    _require_fields(columns, df.columns, "")
    return df.select(*columns)


def conform(
    df: DataFrame, schema: StructType, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the columns of `schema`, matched by name at every depth, then append `passthrough_cols`.

    A missing column raises immediately. A null in a non-nullable field, or a value that does not fit
    its target type, fails the job that evaluates the result, regardless of the session's ANSI setting.
    """
    _require_fields(schema.names, df.columns, "")
    source_schema = df.schema
    conformed_cols = [
        (
            field.name
            if field.nullable and source_schema[field.name].dataType == field.dataType
            else _conform_field(
                field.name, source_schema[field.name].dataType, field
            ).alias(field.name)
        )
        for field in schema
    ]
    return df.select(*conformed_cols, *passthrough_cols)


def _conform_field(
    path: str, source_type: DataType, target_field: StructField
) -> Column:
    value = F.col(path)
    if isinstance(source_type, StructType) and isinstance(
        target_field.dataType, StructType
    ):
        _require_fields(target_field.dataType.names, source_type.names, f"{path}.")
        fields = [
            _conform_field(
                f"{path}.{field.name}", source_type[field.name].dataType, field
            ).alias(field.name)
            for field in target_field.dataType
        ]
        value = F.when(value.isNotNull(), F.struct(*fields))
    elif source_type != target_field.dataType:
        value = _checked_cast(path, source_type, target_field.dataType)
    if target_field.nullable:
        return value
    return F.coalesce(value, F.raise_error(F.lit(f"required field {path} is null")))


def _checked_cast(path: str, source_type: DataType, target_type: DataType) -> Column:
    value = F.col(path)
    cast_value = value.try_cast(target_type)
    is_valid = cast_value.isNotNull()
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        is_valid = cast_value.cast(source_type) == value
    error_message = F.concat(
        F.lit(f"{path} does not fit {target_type.simpleString()}: "),
        value.cast("string"),
    )
    return F.when(value.isNull() | is_valid, cast_value).otherwise(
        F.raise_error(error_message)
    )


def _require_fields(
    required: Sequence[str], available: Sequence[str], prefix: str
) -> None:
    missing = [prefix + name for name in required if name not in available]
    if missing:
        raise SchemaMismatchError(f"the source lacks {', '.join(missing)}")
