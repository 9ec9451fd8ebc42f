"""Individual load steps exposed as named queries, for inspecting each step's effect on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from afterimage import schemas
from afterimage.functions import flags
from afterimage.operators import changes, conform, decode, merges, normalize
from afterimage.operators.intervals import version_timeline
from afterimage.operators.timeline import previous_row
from afterimage.plans import lake, landing
from afterimage.plans.flag_history import CATCH_UP_LOOKBACK_DAYS
from afterimage.plans.queries import DOWNLOADED_AT, RUN_DATE
from afterimage.plans.warehouse import CHUNK_ROWS
from afterimage.schemas import BUSINESS_COLUMNS, INCIDENT, INCIDENTS
from afterimage.sources.catalog import Sandbox, read_dataset
from afterimage.storage import materialize


def source_incremental_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records landed by an eight-day incremental pull from the portal download."""
    sandbox = Sandbox(spark, data_dir)
    table = landing.landing_table(spark, sandbox.path("landing"))
    landed = landing.pull_from_download(
        sandbox.read("portal_snapshot"), table, DOWNLOADED_AT
    )
    return decode.decode_json(landed.rows, "payload", schemas.WIRE_RECORD).select(
        *BUSINESS_COLUMNS
    )


def source_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pulled JSON objects into raw string columns, with null for missing keys."""
    pulls = read_dataset(spark, data_dir, "portal_pulls")
    records = decode.decode_json(pulls, "payload", schemas.WIRE_RECORD, sent_as_text=())
    return records.filter(~F.col(decode.ERRORS_COLUMN).startswith("payload")).select(
        "record_no", *BUSINESS_COLUMNS
    )


def source_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored lake as a table, the way jobs see it, including its load date."""
    return Sandbox(spark, data_dir).lake.read().drop(*schemas.LINEAGE.names)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the interval history to a target schema with fewer columns and exact decimal types."""
    decimal_types = dict.fromkeys(
        ("x_coordinate", "y_coordinate", "year"), DecimalType(38, 9)
    )
    return conform.conform(
        read_dataset(spark, data_dir, "incident_history"),
        schemas.extend(INCIDENT, **decimal_types),
    )


def sink_lake_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed pulls to the lake and return the full table."""
    sandbox = Sandbox(spark, data_dir)
    lake.ingest(sandbox.read("portal_pulls"), sandbox.lake, sandbox.quarantine)
    return sandbox.lake.read().drop(*schemas.LINEAGE.names)


def sink_checked_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the portal download to an empty current table in validated chunks and return the written rows."""
    current = Sandbox(spark, data_dir, start_empty=True).current
    return current.append(
        _read_latest_published(spark, data_dir), rows_per_file=CHUNK_ROWS
    ).rows


def filter_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the downloaded records within the catch-up lookback window."""
    return changes.filter_within_lookback(
        _read_valid_download(spark, data_dir),
        INCIDENTS,
        RUN_DATE,
        CATCH_UP_LOOKBACK_DAYS,
    )


def active_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot of active flag history rows that a refresh reads."""
    return changes.active_snapshot(
        read_dataset(spark, data_dir, "flag_history"), INCIDENTS
    )


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast downloaded timestamps, numbers and booleans to the flag history types; unparseable values become null."""
    target_types = {
        field.name: field.dataType
        for field in schemas.FLAG_RECORD
        if field.dataType != schemas.TEXT
    }
    typed = decode.cast_columns(
        read_dataset(spark, data_dir, "portal_snapshot"), target_types
    )
    return typed.select("line_no", *target_types, decode.is_valid().alias("readable"))


def cast_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the downloaded id and coordinates to the lake types, drop unparseable rows and fill in defaults."""
    numeric_schema = schemas.subset(INCIDENT, *schemas.LAKE_DEFAULTS)
    typed = decode.decode(
        read_dataset(spark, data_dir, "portal_snapshot"), numeric_schema
    ).filter(decode.is_valid())
    return normalize.fill_defaults(typed, schemas.LAKE_DEFAULTS).select(
        "line_no", *numeric_schema.names
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the business columns from the flag history."""
    return conform.project(
        read_dataset(spark, data_dir, "flag_history"), BUSINESS_COLUMNS
    )


def align_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the lake onto the columns of the stored current table, resolved at runtime."""
    sandbox = Sandbox(spark, data_dir)
    return conform.project(
        sandbox.read("incident_lake"), sandbox.current.read().columns
    )


def open_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the current rows to open SCD2 versions."""
    return merges.open_versions(_current(spark, data_dir), INCIDENTS)


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each downloaded record as new, changed or ignored relative to the flag history."""
    versions = materialize(
        _read_valid_download(spark, data_dir).select("line_no", *INCIDENTS.version_key)
    )
    return changes.classify_changes(
        versions, active_snapshot(spark, data_dir), INCIDENTS
    ).drop(changes.STORED)


def insert_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the downloaded records that are new or changed relative to the flag history."""
    inserts = changes.select_new_or_changed(
        materialize(_read_valid_download(spark, data_dir)),
        active_snapshot(spark, data_dir),
        INCIDENTS,
    )
    return inserts.drop(changes.STORED)


def changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake rows that are newer than the current table's row for the same id."""
    return changes.changed_keys(
        *_read_lake_and_dataset(spark, data_dir, "incident_current"), INCIDENTS
    )


def new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake rows whose id is not in the current table."""
    return changes.new_keys(
        *_read_lake_and_dataset(spark, data_dir, "incident_current"), INCIDENTS
    )


def missing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current rows whose version is not in the interval history."""
    return changes.missing_versions(
        _current(spark, data_dir), _read_history(spark, data_dir), INCIDENTS
    )


def deactivate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flag history after deactivating incidents that have a newer version in the download."""
    superseded = changes.changed_keys(
        _read_valid_download(spark, data_dir),
        active_snapshot(spark, data_dir),
        INCIDENTS,
    )
    return merges.deactivate_keys(
        read_dataset(spark, data_dir, "flag_history"), superseded, INCIDENTS
    )


def scd1_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of upserting the download directly into the current table."""
    existing = changes.filter_versioned(
        read_dataset(spark, data_dir, "incident_current"), INCIDENTS
    )
    return merges.upsert(
        existing, _read_valid_download(spark, data_dir), INCIDENTS, [F.desc("line_no")]
    )


def scd2_expire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interval history mid-load, with superseded active rows expired and new ids inserted."""
    return merges.expire_and_add_keys(
        _read_history(spark, data_dir), _current(spark, data_dir), INCIDENTS
    )


def scd2_expire_all_older(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interval history mid-load, using the policy that also updates the expiry of closed rows."""
    history = _read_history(spark, data_dir)
    current = _current(spark, data_dir)
    return merges.expire_and_add_keys(
        history, current, INCIDENTS, merges.Expire.ALL_OLDER
    )


def scd2_insert_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interval history with missing current versions inserted as open rows, without expiring any."""
    return merges.insert_missing_versions(
        _read_history(spark, data_dir), _current(spark, data_dir), INCIDENTS
    )


def transition_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the arrest date of each interval history version, using the same rule as the flag history."""
    timeline, versions = version_timeline(_read_history(spark, data_dir), INCIDENTS)
    arrest_date = flags.transition_date("arrest", "before.arrest", "updated_on")
    with_previous = timeline.scan(versions, before=previous_row("arrest"))
    return with_previous.select(
        "id", "updated_on", "arrest", arrest_date.alias("arrest_date")
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each incident in the flag history."""
    return changes.latest_per_key(
        read_dataset(spark, data_dir, "flag_history"), INCIDENTS
    )


def json_encode_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the downloaded locations to JSON strings, as stored in the flag history."""
    return normalize.encode_json(_read_locations(spark, data_dir), "location")


def json_parse_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the nested JSON address of each downloaded location and flag whether parsing succeeded."""
    parsed = decode.parse_nested_json(
        _read_locations(spark, data_dir), "location.human_address", schemas.ADDRESS
    )
    return parsed.select("line_no", "location", decode.is_valid().alias("readable"))


def default_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the downloaded locations, replacing each null location with a struct of nulls."""
    return normalize.default_struct(_read_locations(spark, data_dir), "location")


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current table with NaN latitudes and longitudes replaced by null."""
    return normalize.nan_to_null(read_dataset(spark, data_dir, "incident_current"))


def stamp_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the load timestamp to the typed download."""
    return normalize.stamp_load_time(
        _read_valid_download(spark, data_dir), "db_updated", DOWNLOADED_AT
    )


def _read_valid_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the portal download and keep the valid rows that have an id and a version timestamp."""
    typed = decode.decode(
        read_dataset(spark, data_dir, "portal_snapshot"),
        INCIDENT,
        INCIDENTS.version_key,
    )
    return typed.filter(decode.is_valid()).drop(decode.ERRORS_COLUMN)


def _read_latest_published(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.latest_per_key(
        _read_valid_download(spark, data_dir), INCIDENTS, [F.desc("line_no")]
    )


def _read_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "portal_snapshot").select(
        "line_no", "location"
    )


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    existing = read_dataset(spark, data_dir, "incident_current")
    return changes.latest_per_key(
        changes.filter_versioned(existing, INCIDENTS), INCIDENTS
    )


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "incident_history")


def _read_lake_and_dataset(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[DataFrame, DataFrame]:
    return read_dataset(spark, data_dir, "incident_lake"), read_dataset(
        spark, data_dir, name
    )
