"""Decode wire-format text into typed columns, recording validation errors per row.

Each operator sets unparseable values to null and appends `field: problem` to the row's string
column `faults`. The caller decides whether to quarantine invalid rows, report them or fail the job.
Nested fields are identified by dotted paths.
"""

from collections.abc import Collection, Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, StringType, StructField, StructType

from afterimage.functions.wire import (
    to_string_schema,
    parse_json,
    parse_object,
    parse_scalar,
    sent_scalar,
    sent_text,
)

ERRORS_COLUMN = "faults"

# Sentinel wire type for field values returned by `parse_json`.
_MEMBER = NullType()


def decode(
    df: DataFrame, schema: StructType, required: Collection[str] = ()
) -> DataFrame:
    """Parse wire-format columns into the types in `schema`; other columns pass through.

    A nested record may be a struct or a JSON string, at any depth. A value that cannot be parsed as
    its type is reported as `unreadable`. A null at a `required` path is reported as `missing`, unless
    its parent record is itself null or malformed.
    """
    plan = _DecodePlan(required, sent_as_text=None)
    wire_types = {field.name: field.dataType for field in df.schema}
    columns = {
        field.name: plan.value(F.col(field.name), wire_types[field.name], field)
        for field in schema
    }
    return plan.apply(df, columns)


def decode_json(
    df: DataFrame,
    column: str,
    schema: StructType,
    required: Collection[str] = (),
    sent_as_text: Collection[str] | None = None,
) -> DataFrame:
    """Parse the JSON objects in `column` into the typed columns of `schema`, using the rules of `decode`.

    Missing keys become null; keys outside `schema` are ignored. Anything other than a single complete
    object is reported as `not_object`. If `sent_as_text` is given, nested records at those paths must
    be JSON-encoded strings, and all other nested records must be JSON objects.
    """
    plan = _DecodePlan(required, sent_as_text)
    record = plan.once(parse_json(F.col(column), to_string_schema(schema)), step=0)
    plan.note(record.isNull(), column, "not_object")
    columns = {
        field.name: plan.value(record[field.name], _MEMBER, field, record, step=1)
        for field in schema
    }
    return plan.apply(df, columns)


def cast_columns(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Parse each column in `types` from wire-format text into its target type."""
    return decode(
        df,
        StructType([StructField(name, data_type) for name, data_type in types.items()]),
    )


def parse_nested_json(df: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Parse the JSON string at `path`, which may be a nested field, into a struct of type `schema`."""

    def replace_type(field: StructField, parts: list[str]) -> StructField:
        if field.name != parts[0]:
            return field
        data_type = (
            StructType([replace_type(child, parts[1:]) for child in field.dataType])
            if parts[1:]
            else schema
        )
        return StructField(field.name, data_type)

    parts = path.split(".")
    return decode(df, StructType([replace_type(df.schema[parts[0]], parts)]))


def required_paths(schema: StructType, prefix: str = "") -> Iterator[str]:
    """Yield the dotted path of each non-nullable field in `schema`."""
    for field in schema:
        if not field.nullable:
            yield prefix + field.name
        if isinstance(field.dataType, StructType):
            yield from required_paths(field.dataType, f"{prefix}{field.name}.")


def is_valid() -> Column:
    """Return a predicate that is true for decoded rows with no errors."""
    return F.col(ERRORS_COLUMN) == ""


def explode_errors() -> Column:
    """Return a generator expression that emits `field` and `problem` for each error in a decoded row."""
    error_map = F.when(
        ~is_valid(), F.str_to_map(ERRORS_COLUMN, F.lit(", "), F.lit(": "))
    )
    return F.explode(error_map).alias("field", "problem")


def fail_on_errors(df: DataFrame) -> DataFrame:
    """Fail the job when it evaluates the first invalid row, as an alternative to quarantining."""
    error = F.raise_error(F.concat(F.lit("faulty record: "), ERRORS_COLUMN))
    return df.filter(F.when(is_valid(), True).otherwise(error)).drop(ERRORS_COLUMN)


def spread(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition by an evenly distributed column if the scan has fewer partitions than cores.

    Input splits are sized for reading, but JSON compresses well and takes far longer to parse than to
    shuffle. Large inputs already have enough partitions and are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, partition_col)
        if df.rdd.getNumPartitions() < num_cores
        else df
    )


def evaluate_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated once per row.

    Spark inlines a projected expression into every filter that references it, which would parse each
    payload a dozen times. Wrapping the expressions in a generator prevents this.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(
        *other_cols,
        F.inline(
            F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
        ),
    )


class _DecodePlan:
    """Collects a schema's parse, cast and validation expressions and applies them in one step per nesting level."""

    def __init__(self, required: Collection[str], sent_as_text: Collection[str] | None):
        self._required = required
        self._sent_as_text = sent_as_text
        self._steps: dict[int, dict[str, Column]] = {}
        self._faults: list[Column] = []

    def once(self, expr: Column, step: int) -> Column:
        """Register and return a temporary column for `expr`, which may reference those of earlier steps."""
        columns = self._steps.setdefault(step, {})
        name = f"_read_{step}_{len(columns)}"
        columns[name] = expr
        return F.col(name)

    def note(self, condition: Column, path: str, error_code: str) -> None:
        self._faults.append(F.when(condition, f"{path}: {error_code}"))

    def value(
        self,
        raw: Column,
        wire_type: DataType,
        field: StructField,
        parent: Column | None = None,
        prefix: str = "",
        step: int = 0,
    ) -> Column:
        """Return the raw value parsed as the field's type, and register its validation checks."""
        path = prefix + field.name
        data_type = field.dataType
        if path in self._required:
            self.note(
                raw.isNull() if parent is None else raw.isNull() & parent.isNotNull(),
                path,
                "missing",
            )
        if not isinstance(data_type, StructType):
            if wire_type == _MEMBER:
                raw, wire_type = (
                    sent_text if isinstance(data_type, StringType) else sent_scalar
                )(raw), StringType()
            return (
                raw
                if wire_type == data_type
                else self._checked(raw, parse_scalar(raw, data_type), path, step)
            )
        if not isinstance(wire_type, StructType):
            raw = self._checked(
                raw,
                self._members(raw, wire_type, to_string_schema(data_type), path),
                path,
                step,
            )
            wire_type, step = (
                StructType([StructField(name, _MEMBER) for name in data_type.names]),
                step + 1,
            )
        children = [
            self.value(
                raw[name],
                wire_type[name].dataType,
                data_type[name],
                raw,
                f"{path}.",
                step,
            ).alias(name)
            for name in data_type.names
        ]
        return (
            raw
            if wire_type == data_type
            else F.when(raw.isNotNull(), F.struct(*children))
        )

    def apply(self, df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
        """Add or replace `columns` and append new validation errors to any existing ones."""
        temp_cols = [name for step in self._steps.values() for name in step]
        for step in sorted(self._steps):
            df = df.withColumns(self._steps[step])
        if temp_cols:
            df = evaluate_once(df, {name: F.col(name) for name in temp_cols})
        existing = (
            [F.when(~is_valid(), F.col(ERRORS_COLUMN))]
            if ERRORS_COLUMN in df.columns
            else []
        )
        return df.withColumns(
            {**columns, ERRORS_COLUMN: F.concat_ws(", ", *existing, *self._faults)}
        ).drop(*temp_cols)

    def _members(
        self, raw: Column, wire_type: DataType, schema: StructType, path: str
    ) -> Column:
        if wire_type != _MEMBER:
            return parse_json(raw, schema)
        if self._sent_as_text is None:
            return parse_json(sent_text(raw), schema)
        if path in self._sent_as_text:
            return parse_json(F.when(~raw.startswith("{"), sent_scalar(raw)), schema)
        return parse_object(raw, schema)

    def _checked(self, raw: Column, parse_expr: Column, path: str, step: int) -> Column:
        parsed = self.once(parse_expr, step)
        self.note(raw.isNotNull() & parsed.isNull(), path, "unreadable")
        return parsed
