"""Built-in incident schemas for portal payloads and stored tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from afterimage.spec import HistorySpec

INCIDENTS = HistorySpec(
    key=("id",),
    version="updated_on",
    expiry="record_expr_date",
    flag="arrest",
    flag_date="arrest_date",
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()


def struct(required: tuple[str, ...] = (), /, **types: DataType) -> StructType:
    """Build a schema from keyword arguments; only the columns in `required` are non-nullable."""
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in types.items()
        ]
    )


def extend(schema: StructType, /, **types: DataType) -> StructType:
    """Return a copy of `schema` with the named fields replaced in position, or appended if new."""
    fields = {field.name: field for field in [*schema, *struct(**types)]}
    return StructType(list(fields.values()))


def subset(schema: StructType, *names: str) -> StructType:
    """Select the named fields of `schema`, in the order given."""
    return StructType([schema[name] for name in names])


ADDRESS = struct(address=TEXT, city=TEXT, state=TEXT, zip=TEXT)
LOCATION = struct(latitude=DOUBLE, longitude=DOUBLE, human_address=ADDRESS)

# The business columns of an incident, in the order in which the portal publishes them.
INCIDENT = struct(
    ("id",),
    id=LONG,
    case_number=TEXT,
    date=TIME,
    block=TEXT,
    iucr=TEXT,
    primary_type=TEXT,
    description=TEXT,
    location_description=TEXT,
    arrest=BOOLEAN,
    domestic=BOOLEAN,
    beat=TEXT,
    district=TEXT,
    ward=TEXT,
    community_area=TEXT,
    fbi_code=TEXT,
    x_coordinate=LONG,
    y_coordinate=LONG,
    year=LONG,
    updated_on=TIME,
    latitude=DOUBLE,
    longitude=DOUBLE,
    location=LOCATION,
)
VERSION_KEY = subset(INCIDENT, "id", "updated_on")
BUSINESS_COLUMNS = tuple(INCIDENT.names)

# Columns tracked for changes. `location` is excluded because it duplicates the coordinates and the block.
CONTENT_COLUMNS = tuple(
    name for name in BUSINESS_COLUMNS if name not in ("id", "updated_on", "location")
)
COORDINATE_COLUMNS = ("x_coordinate", "y_coordinate", "latitude", "longitude")

# Sentinel used in the lake and warehouse for records that arrive without an id.
MISSING_ID = 0

# Defaults that the lake stores for missing values.
LAKE_DEFAULTS = {
    "id": MISSING_ID,
    "x_coordinate": 0,
    "y_coordinate": 0,
    "latitude": 0.0,
    "longitude": 0.0,
}

# Lineage columns that trace a lake row back to the load that ingested it.
LINEAGE = struct(record_no=LONG, source=TEXT)
_METADATA_COLUMNS = (
    "db_updated",
    *LINEAGE.names,
    INCIDENTS.active,
    INCIDENTS.expiry,
    INCIDENTS.flag_date,
)


def record_schema(table_schema: StructType) -> StructType:
    """Return the fields that come from the portal, excluding metadata columns."""
    return StructType(
        [field for field in table_schema if field.name not in _METADATA_COLUMNS]
    )


def lake_schema(record: StructType) -> StructType:
    """Build the lake schema for the given record schema."""
    return extend(record, db_updated=TIME)


def interval_history_schema(record: StructType) -> StructType:
    """Build the interval history (SCD Type 2) schema for the given record schema."""
    return extend(
        StructType([record[0], StructField("is_active", BOOLEAN), *record[1:]]),
        record_expr_date=TIME,
    )


def flag_history_schema(record: StructType) -> StructType:
    """Build the flag history schema for the given record schema."""
    return extend(record, arrest_date=DATE, is_active=BOOLEAN)


LAKE = lake_schema(INCIDENT)
INTERVAL_HISTORY = interval_history_schema(INCIDENT)
FLAG_RECORD = extend(INCIDENT, x_coordinate=DOUBLE, y_coordinate=DOUBLE, location=TEXT)
FLAG_HISTORY = flag_history_schema(FLAG_RECORD)

# Nested fields that the portal sends as JSON-encoded strings rather than objects.
JSON_STRING_FIELDS = ("location.human_address",)
WIRE_LOCATION = struct(latitude=TEXT, longitude=TEXT, human_address=TEXT)
WIRE_RECORD = extend(
    struct(**dict.fromkeys(BUSINESS_COLUMNS, TEXT)), location=WIRE_LOCATION
)

PULLS = struct(record_no=LONG, pulled_at=TIME, payload=TEXT)
PAGES = struct(
    response_no=LONG,
    page_no=LONG,
    fetched_at=TIME,
    http_status=IntegerType(),
    body=TEXT,
)
SNAPSHOT = StructType([StructField("line_no", LONG), *WIRE_RECORD])
