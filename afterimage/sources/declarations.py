"""Read and write JSON schema declarations: lists of `{"name", "type", "mode", "fields"}` objects."""

import json

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from afterimage.schemas import BOOLEAN, DATE, DOUBLE, LONG, TEXT, TIME
from afterimage.storage import Folder

# Supported scalar type names, in addition to NUMERIC.
_SCALAR_TYPES = {
    "STRING": TEXT,
    "INTEGER": LONG,
    "FLOAT": DOUBLE,
    "BOOLEAN": BOOLEAN,
    "DATE": DATE,
    "DATETIME": TIME,
}
_MODES = ("NULLABLE", "REQUIRED")

EXACT_DECIMAL = DecimalType(38, 9)


def parse_declaration(
    schema_json: str, numeric: DataType = EXACT_DECIMAL
) -> StructType:
    """Parse a JSON declaration into a Spark schema; `REQUIRED` fields are non-nullable.

    `numeric` is the Spark type for `NUMERIC` fields. Pass `LongType()` if they hold integers.
    """
    return _record(json.loads(schema_json), {**_SCALAR_TYPES, "NUMERIC": numeric})


def read_declaration(spark: SparkSession, path: str) -> StructType:
    """Read a JSON schema file from any file system that Spark supports."""
    folder, _, filename = path.rpartition("/")
    return parse_declaration(Folder(spark, folder or ".").read_text(filename))


def write_declaration(spark: SparkSession, path: str, schema: StructType) -> None:
    """Write `schema` to a new JSON file, for example as a template for a custom schema."""
    folder, _, filename = path.rpartition("/")
    Folder(spark, folder or ".").write_text(
        filename, json.dumps([_declared(field) for field in schema], indent=2)
    )


def _declared(field: StructField) -> dict:
    spec = {"name": field.name, "mode": "NULLABLE" if field.nullable else "REQUIRED"}
    if isinstance(field.dataType, StructType):
        return {
            **spec,
            "type": "RECORD",
            "fields": [_declared(subfield) for subfield in field.dataType],
        }
    type_names = {
        data_type: name
        for name, data_type in {**_SCALAR_TYPES, "NUMERIC": EXACT_DECIMAL}.items()
    }
    return {**spec, "type": type_names[field.dataType]}


def _record(field_specs: list[dict], scalar_types: dict[str, DataType]) -> StructType:
    return StructType([_parse_field(spec, scalar_types) for spec in field_specs])


def _parse_field(spec: dict, scalar_types: dict[str, DataType]) -> StructField:
    name = spec["name"]
    type_name = spec["type"].upper()
    mode = spec.get("mode", "NULLABLE").upper()
    if mode not in _MODES:
        raise ValueError(f"field {name} has the unknown mode {mode}")
    if type_name != "RECORD" and type_name not in scalar_types:
        raise ValueError(f"field {name} has the unknown type {type_name}")
    data_type = (
        _record(spec["fields"], scalar_types)
        if type_name == "RECORD"
        else scalar_types[type_name]
    )
    return StructField(name, data_type, nullable=mode == "NULLABLE")
