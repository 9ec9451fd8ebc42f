"""Staging tables for pulled records, with a declared or evolving schema and no lookback filter or defaults.

Each row's record key is stored in the data files alongside the table's columns, so no record is loaded twice.
"""

import hashlib
import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from afterimage.functions.times import timestamp_ntz_lit
from afterimage.functions.wire import is_container, parse_json, sent_text
from afterimage.operators.decode import (
    ERRORS_COLUMN,
    evaluate_once,
    required_paths,
    spread,
)
from afterimage.plans import intake
from afterimage.schemas import LONG, TEXT, TIME, struct
from afterimage.sources.declarations import read_declaration
from afterimage.sources.quarantine import Quarantine
from afterimage.sources.tables import Table, WriteResult

_RECORD_KEY_SCHEMA = struct(source=TEXT, pulled_at=TIME, record_no=LONG)
_LANDED_AS = "_landed_as"

# Metadata entry in which an evolving table maps each column's JSON key to the time of the first pull containing it.
_KEYS = "keys"
_NESTED_KEYS = "nested_keys"
_BASE_SCHEMA = struct(
    source=TEXT, pulled_at=TIME, record_no=LONG, **{_NESTED_KEYS: ArrayType(TEXT)}
)


def load_with_declared_schema(
    landed_df: DataFrame, path: str, schema_path: str, quarantine: Quarantine
) -> WriteResult:
    """Append schema-conforming records to the table at `path`. A new table takes its schema from `schema_path`."""
    table = Table(
        landed_df.sparkSession,
        path,
        read_declaration(landed_df.sparkSession, schema_path),
    )
    pulls = intake.pending_pulls(landed_df, table)
    records_df = intake.select_pull_records(landed_df, pulls)
    if table.version:
        existing_keys_df = table.read(
            annotations=struct(**{_LANDED_AS: _RECORD_KEY_SCHEMA})
        ).select(f"{_LANDED_AS}.*")
        records_df = intake.exclude_existing(
            records_df, intake.select_pull_records(existing_keys_df, pulls)
        )
    records_df = records_df.withColumn(_LANDED_AS, F.struct(*_RECORD_KEY_SCHEMA.names))
    incoming_df = intake.decode_incoming(
        records_df, table.schema, set(required_paths(table.schema)), lookback_days=None
    )
    with intake.accepted_records(incoming_df, quarantine) as valid_df:
        result = table.append(
            valid_df, intake.build_pull_notes(pulls), annotations=[_LANDED_AS]
        )
    return WriteResult(result.rows.drop(_LANDED_AS), result.count)


def evolving_table(spark: SparkSession, path: str) -> Table:
    """Return a table with a string column per JSON key seen. `nested_keys` lists each row's keys with nested JSON."""
    return Table(spark, path, _BASE_SCHEMA)


def append_with_schema_evolution(
    landed_df: DataFrame, table: Table, quarantine: Quarantine
) -> None:
    """Append each new pull to an `evolving_table` in a separate commit, adding columns for new keys."""
    pulls = intake.pending_pulls(landed_df, table)
    records_df = intake.exclude_existing(
        intake.select_pull_records(landed_df, pulls),
        intake.select_pull_records(table.read_or_empty(), pulls),
    )
    parsed_df = evaluate_once(
        spread(records_df, "record_no"),
        {"members": parse_json(F.col("payload"), MapType(TEXT, TEXT))},
    )
    incoming_df = parsed_df.select(
        *intake.RECORD_KEY,
        F.when(F.isnull("members"), F.col("payload")).alias("payload"),
        F.when(F.isnull("members"), "payload: not_object")
        .otherwise("")
        .alias(ERRORS_COLUMN),
        # Reverse the arrays so that looking up a duplicate JSON key returns its last value.
        F.reverse(F.map_keys("members")).alias("keys"),
        F.reverse(F.map_values("members")).alias("values"),
    )
    with intake.accepted_records(incoming_df, quarantine) as valid_df:
        first_seen_df = (
            valid_df.select("pulled_at", F.explode("keys").alias("key"))
            .groupBy("key")
            .agg(F.min("pulled_at"))
        )
        incoming_keys = sorted(
            (seen_at, key) for key, seen_at in first_seen_df.collect()
        )
        first_seen_by_key = dict(table.notes.get(_KEYS, {}))
        for pull in pulls:
            for seen_at, key in incoming_keys:
                if seen_at <= pull.pulled_at:
                    first_seen_by_key[key] = min(
                        first_seen_by_key.get(key, seen_at.isoformat()),
                        seen_at.isoformat(),
                    )
            table.append(
                _extract_columns(
                    intake.select_pull_records(valid_df, [pull]),
                    list(first_seen_by_key),
                ),
                {**pull.note, _KEYS: first_seen_by_key},
                widen=True,
            )


def unpivot_non_null_cells(table: Table) -> DataFrame:
    """Unpivot the non-null cells of an `evolving_table` to `record_no`, `field`, `added_at`, and `value` or `nested`."""
    cells = [
        F.struct(
            F.lit(key),
            timestamp_ntz_lit(datetime.fromisoformat(added_at)),
            F.col(key_to_column_name(key)).alias("text"),
        )
        for key, added_at in table.notes.get(_KEYS, {}).items()
    ]
    cell_array = F.array(*cells).cast(
        ArrayType(struct(field=TEXT, added_at=TIME, text=TEXT))
    )
    non_null_df = (
        table.read_or_empty()
        .select("record_no", _NESTED_KEYS, F.inline(cell_array))
        .filter(F.isnotnull("text"))
    )
    is_nested = F.array_contains(_NESTED_KEYS, F.col("field"))
    value_columns = [
        F.when(~is_nested, F.col("text")).alias("value"),
        F.when(is_nested, F.col("text")).alias("nested"),
    ]
    return non_null_df.select("record_no", "field", "added_at", *value_columns)


def key_to_column_name(key: str) -> str:
    """Map a JSON key to a column name. Spark ignores case and treats dots specially, so unsafe keys get a hash suffix."""
    if (
        re.fullmatch("[a-z][a-z0-9_]*", key)
        and key not in (*_BASE_SCHEMA.names, "commit")
        and "__" not in key
    ):
        return key
    return f"key_{re.sub('[^a-z0-9]', '_', key.lower())[:40]}__{hashlib.sha256(key.encode()).hexdigest()[:12]}"


def _extract_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    def find_key_index(key: Column | str) -> Column:
        return (F.array_position("keys", key) - 1).cast("int")

    def is_nested(key: Column, index: Column) -> Column:
        return is_container(F.get("values", index)) & (index == find_key_index(key))

    decoded_df = evaluate_once(df, {"texts": F.transform("values", sent_text)})
    value_columns = [
        F.get("texts", find_key_index(key)).alias(key_to_column_name(key))
        for key in keys
    ]
    # In a separate projection, codegen would fuse the value columns into one method too large for the JVM to compile.
    return decoded_df.select(
        *intake.RECORD_KEY,
        F.filter("keys", is_nested).alias(_NESTED_KEYS),
        *value_columns,
    )
