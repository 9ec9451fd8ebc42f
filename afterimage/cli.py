"""Load, repair and query the incident tables.

Tables that a command writes are managed directories. Read-only inputs can be either a managed table or
any Parquet dataset.
"""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from afterimage import schemas
from afterimage.audits import sketches
from afterimage.audits.pulls import validate
from afterimage.incidents import get_first_versions
from afterimage.models import outcomes
from afterimage.operators.bitemporal import as_known_on
from afterimage.operators.intervals import as_of
from afterimage.operators.merges import Expire
from afterimage.plans import attempts, retention, staging, summary, warehouse
from afterimage.plans import flag_history as flags
from afterimage.plans import history as mending
from afterimage.plans import lake as lakes
from afterimage.plans import landing as pulling
from afterimage.plans.nightly import NightlyRun
from afterimage.plans.withdrawals import MAX_WITHDRAWN_SHARE
from afterimage.queries import named_queries
from afterimage.session import build_session
from afterimage.sources import catalog
from afterimage.sources.declarations import read_declaration, write_declaration
from afterimage.sources.portal import HttpPortal, Paging
from afterimage.sources.quarantine import Quarantine
from afterimage.sources.tables import Table
from afterimage.streaming import loads, monitors
from afterimage.streaming.batches import Schedule, read_file_stream

_RECORD_TABLES = {
    "lake": catalog.lake_table,
    "current": catalog.current_table,
    "history": catalog.history_table,
    "flag_history": catalog.flag_history_table,
}
_TABLES = {"landing": pulling.landing_table, **_RECORD_TABLES}
_MONITORS = {
    "versions": monitors.VersionFeed,
    "alerts": monitors.ArrestAlerts,
    "windows": monitors.UpdateWindows,
    "totals": monitors.DistrictTotals,
    "sessions": monitors.RevisionSessions,
    "health": monitors.LoadHealth,
}
_OUTCOMES = {
    "arrest": outcomes.arrest_examples,
    "reclassification": outcomes.reclassification_examples,
}

# Each command parameter maps to the CLI option of the same name, which is required unless it has a default.
_OPTIONS = {
    "landing": {"help": "table of landed pulls"},
    "lake": {"help": "lake table"},
    "current": {"help": "current table"},
    "history": {"help": "interval history table"},
    "flag_history": {"help": "flag history table"},
    "quarantine": {"help": "folder for rejected rows"},
    "pulls": {"help": "landed records: record_no, pulled_at, payload"},
    "download": {"help": "full download of the portal: line_no and the wire columns"},
    "responses": {"help": "stored responses to a paged request"},
    "arrivals": {"help": "folder or append-only table to follow as a stream"},
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "interval": {
        "help": "keep running and look for input this often, such as '10 minutes'"
    },
    "files_per_batch": {
        "help": "work off a backlog in batches of so many files",
        "type": int,
    },
    "output": {"help": "where to write the result"},
    "dataset": {"help": "existing Parquet dataset"},
    "data_dir": {"help": "folder that holds the tables under their usual names"},
    "declaration": {
        "help": "JSON file that declares the schema, in place of the incident schema"
    },
    "table": {"help": "any table that a command maintains"},
    "archive": {"help": "table of archived lake rows"},
    "log": {"help": "table of load attempts"},
    "strict": {
        "help": "fail on a malformed record or a repeated id, and load nothing",
        "action": "store_true",
    },
    "max_share": {
        "help": "refuse a download that lacks a larger share of the incidents",
        "type": float,
    },
    "retention_days": {
        "help": "keep all rows loaded within this many days",
        "type": int,
    },
    "flag_lookback_days": {"help": "the lookback of the flag history", "type": int},
    "known_on": {
        "help": "use only what had been loaded by this date",
        "type": date.fromisoformat,
    },
    "url": {"help": "JSON endpoint of the portal's dataset"},
    "token_variable": {
        "help": "environment variable that holds the portal's access token"
    },
    "readers": {"help": "tasks that read the portal side by side", "type": int},
    "requests_per_second": {
        "help": "rate limit for all readers together",
        "type": float,
    },
    "lookback_days": {
        "help": "take records stamped since the start of the day this many days back",
        "type": int,
    },
    "chunk_rows": {"help": "most rows in one file", "type": int},
    "run_date": {
        "help": "day from which the lookback counts",
        "type": date.fromisoformat,
    },
    "at": {
        "help": "zoneless time, such as 2024-06-30T21:00",
        "type": datetime.fromisoformat,
    },
    "expire": {
        "help": "which older history rows a new version closes",
        "type": Expire,
        "choices": list(Expire),
    },
    "kind": {"help": "what the table holds", "choices": list(_TABLES)},
    "outcome": {"help": "what to predict", "choices": list(_OUTCOMES)},
    "model": {"help": "folder of the saved model"},
    "summaries": {"help": "folder of the lake's sketches and version filter"},
    "view": {"help": "which live view to keep", "choices": list(_MONITORS)},
    "name": {
        "help": "a name from list-queries",
        "choices": list(named_queries()),
        "metavar": "NAME",
    },
}

_COMMANDS: dict[str, Callable[..., None]] = {}


def _command(action: Callable[..., None]) -> Callable[..., None]:
    _COMMANDS[action.__name__.replace("_", "-")] = action
    return action


@_command
def adopt(kind: str, dataset: str, output: str) -> None:
    """Create a table from an existing Parquet dataset without copying the data."""
    _TABLES[kind](build_session(), output).adopt(dataset)


@_command
def pull(
    url: str,
    landing: Table,
    at: datetime,
    lookback_days: int = pulling.LOOKBACK_DAYS,
    token_variable: str | None = None,
    readers: int = Paging.readers,
    requests_per_second: float = Paging.requests_per_second,
) -> None:
    """Fetch recently updated portal records into the landing table, using the given pull time."""
    paging = Paging(readers, requests_per_second=requests_per_second)
    pulling.pull(_portal(url, token_variable), landing, at, lookback_days, paging)


@_command
def pull_from_download(
    download: DataFrame,
    landing: Table,
    at: datetime,
    lookback_days: int = pulling.LOOKBACK_DAYS,
) -> None:
    """Load a bulk download's recently updated records into the landing table, using the given pull time."""
    pulling.pull_from_download(download, landing, at, lookback_days)


@_command
def nightly(
    url: str,
    landing: Table,
    lake: Table,
    flag_history: Table,
    quarantine: Quarantine,
    run_date: date,
    lookback_days: int = lakes.LOOKBACK_DAYS,
    flag_lookback_days: int = flags.NIGHTLY_LOOKBACK_DAYS,
    token_variable: str | None = None,
    readers: int = Paging.readers,
    requests_per_second: float = Paging.requests_per_second,
) -> None:
    """Pull records from the portal and load them into the lake and the flag history."""
    run = NightlyRun(
        run_date, lake, flag_history, quarantine, lookback_days, flag_lookback_days
    )
    run.from_portal(
        _portal(url, token_variable),
        landing,
        Paging(readers, requests_per_second=requests_per_second),
    )


@_command
def nightly_from_pages(
    responses: DataFrame,
    lake: Table,
    flag_history: Table,
    quarantine: Quarantine,
    run_date: date,
    lookback_days: int = lakes.LOOKBACK_DAYS,
    flag_lookback_days: int = flags.NIGHTLY_LOOKBACK_DAYS,
) -> None:
    """Load one night's stored page responses into the lake and the flag history."""
    NightlyRun(
        run_date, lake, flag_history, quarantine, lookback_days, flag_lookback_days
    ).from_responses(responses)


@_command
def scan_pages(
    responses: DataFrame,
    output: str,
    quarantine: Quarantine,
    run_date: date,
    lookback_days: int = pulling.LOOKBACK_DAYS,
) -> None:
    """Parse stored page responses into raw records and report pages with no valid response."""
    pulling.scan_responses(
        responses, quarantine, run_date, lookback_days
    ).write.parquet(output)


@_command
def validate_pulls(
    pulls: DataFrame,
    output: str,
    quarantine: Quarantine,
    declaration: str | None = None,
) -> None:
    """Report all validation errors for each pulled record."""
    schema = (
        read_declaration(pulls.sparkSession, declaration)
        if declaration
        else schemas.INCIDENT
    )
    validate(pulls, schema, quarantine).write.parquet(output)


@_command
def declare(output: str) -> None:
    """Export the incident schema as a template for custom schema declarations."""
    write_declaration(build_session(), output, schemas.INCIDENT)


@_command
def load_declared(
    pulls: DataFrame, declaration: str, output: str, quarantine: Quarantine
) -> None:
    """Load all pulled records into a table whose schema is defined solely by a declaration file."""
    staging.load_with_declared_schema(pulls, output, declaration, quarantine)


@_command
def land_all_keys(pulls: DataFrame, output: str, quarantine: Quarantine) -> None:
    """Append pulls to a table with schema evolution, adding a column for each new JSON key."""
    staging.append_with_schema_evolution(
        pulls, staging.evolving_table(pulls.sparkSession, output), quarantine
    )


@_command
def refresh_flag_history(
    pulls: DataFrame,
    flag_history: Table,
    quarantine: Quarantine,
    lookback_days: int = flags.NIGHTLY_LOOKBACK_DAYS,
    strict: bool = False,
) -> None:
    """Deactivate superseded rows of the flag history and append the pulled versions."""
    flags.refresh(pulls, flag_history, quarantine, lookback_days, strict)


@_command
def refresh_pull_by_pull(
    pulls: DataFrame, flag_history: Table, quarantine: Quarantine, log: str
) -> None:
    """Load each pull into the flag history in strict mode, retry without invalid records, and log every attempt."""
    attempts.load_strictly(
        pulls, flag_history, quarantine, attempts.attempt_log(pulls.sparkSession, log)
    )


@_command
def catch_up_flag_history(
    download: DataFrame,
    flag_history: Table,
    quarantine: Quarantine,
    run_date: date,
    lookback_days: int = flags.CATCH_UP_LOOKBACK_DAYS,
) -> None:
    """Backfill the flag history from a download after an outage."""
    flags.catch_up(download, flag_history, quarantine, run_date, lookback_days)


@_command
def retire_withdrawn(
    download: DataFrame, flag_history: Table, max_share: float = MAX_WITHDRAWN_SHARE
) -> None:
    """Deactivate the incidents that the portal no longer publishes."""
    flags.retire_withdrawn(download, flag_history, max_share)


@_command
def repair_flag_history(flag_history: Table) -> None:
    """Recompute all active flags and arrest dates."""
    flags.repair(flag_history)


@_command
def migrate_flag_history(flag_history: Table, history: Table) -> None:
    """Migrate the flag history to an interval history."""
    flags.migrate_to_intervals(flag_history.read(), history)


@_command
def ingest_lake(
    pulls: DataFrame,
    lake: Table,
    quarantine: Quarantine,
    lookback_days: int = lakes.LOOKBACK_DAYS,
    strict: bool = False,
) -> None:
    """Append pulls that are not yet in the lake."""
    lakes.ingest(pulls, lake, quarantine, lookback_days, strict)


@_command
def salvage_rejected(
    quarantine: Quarantine,
    lake: Table,
    run_date: date,
    lookback_days: int = lakes.LOOKBACK_DAYS,
) -> None:
    """Append versions received only as malformed records, discarding their unparseable values."""
    lakes.salvage(quarantine, lake, run_date, lookback_days)


@_command
def archive_lake(
    lake: Table,
    current: Table,
    history: Table,
    archive: str,
    run_date: date,
    retention_days: int = retention.RETENTION_DAYS,
) -> None:
    """Archive lake rows past the retention period whose version is already in the warehouse."""
    archive_table = retention.archive_table(lake.spark, archive)
    retention.archive_absorbed(
        lake, current.read(), history.read(), archive_table, run_date, retention_days
    )


@_command
def compact_table(table: str) -> None:
    """Compact a table's patches into a single commit to speed up reads."""
    Table(build_session(), table).compact()


@_command
def compact_lake(lake: Table, output: str) -> None:
    """Write a deduplicated copy of the lake."""
    lakes.compact(lake.read(), lakes.compacted_lake_table(lake.spark, output))


@_command
def upsert_current(lake: Table, current: Table, quarantine: Quarantine) -> None:
    """Upsert the latest lake records into the current table."""
    warehouse.upsert_current(lake, current, quarantine)


@_command
def update_history(
    current: Table,
    history: Table,
    quarantine: Quarantine,
    expire: Expire = Expire.ACTIVE,
) -> None:
    """Merge changes from the current table into the interval history."""
    warehouse.update_history(current, history, quarantine, expire)


@_command
def load_warehouse(
    lake: Table,
    current: Table,
    history: Table,
    quarantine: Quarantine,
    expire: Expire = Expire.ACTIVE,
    strict: bool = False,
) -> None:
    """Upsert lake records into the current table, then update the interval history."""
    warehouse.load(lake, current, history, quarantine, expire, strict)


@_command
def load_pulls(
    pulls: DataFrame,
    lake: Table,
    current: Table,
    history: Table,
    quarantine: Quarantine,
    lookback_days: int = lakes.LOOKBACK_DAYS,
    expire: Expire = Expire.ACTIVE,
    strict: bool = False,
) -> None:
    """Ingest pulls into the lake, then update the current table and the interval history."""
    warehouse.load_pulls(
        pulls, lake, current, history, quarantine, lookback_days, expire, strict
    )


@_command
def initial_load(
    download: DataFrame,
    at: datetime,
    lake: Table,
    current: Table,
    history: Table,
    quarantine: Quarantine,
) -> None:
    """Create the lake, current table and interval history from a download taken at the given time."""
    warehouse.initial_load(download, at, lake, current, history, quarantine)


@_command
def append_new_ids(
    lake: Table, current: Table, chunk_rows: int = warehouse.CHUNK_ROWS
) -> None:
    """Append incidents missing from the current table, in validated chunks."""
    warehouse.append_new_ids(lake.read(), current, chunk_rows)


@_command
def repair_history(history: Table, quarantine: Quarantine) -> None:
    """Repair the history so that each incident has one active row and contiguous validity ranges."""
    mending.repair_ranges(history, quarantine)


@_command
def merge_late_versions(lake: Table, history: Table, quarantine: Quarantine) -> None:
    """Merge all missing lake versions into the interval history in chronological order."""
    mending.merge_late_versions(lakes.read_with_archives(lake), history, quarantine)


@_command
def collapse_history(history: Table) -> None:
    """Drop versions in which only the update timestamp changed."""
    mending.collapse_unchanged_versions(history)


@_command
def replay_history(lake: Table, history: Table, current: Table) -> None:
    """Rebuild the warehouse from the lake, reproducing the result of the nightly loads."""
    mending.replay(lakes.read_with_archives(lake), history, current)


@_command
def close_withdrawn(
    download: DataFrame,
    at: datetime,
    history: Table,
    current: Table,
    max_share: float = MAX_WITHDRAWN_SHARE,
) -> None:
    """Expire the history rows of incidents missing from a download taken at the given time."""
    mending.close_withdrawn(download, at, history, current, max_share)


@_command
def roll_back(history: Table, current: Table, at: datetime) -> None:
    """Roll the warehouse back to the versions updated at or before the given time."""
    mending.roll_back(history, current, at)


@_command
def update_summary(lake: Table, current: Table, output: str) -> None:
    """Incrementally update the monthly summary in the output directory from the lake's changes."""
    summary.update_summary(
        lake, current.read(), summary.monthly_summary(lake.spark, output)
    )


@_command
def update_sketches(lake: Table, summaries: str) -> None:
    """Update the monthly distinct-count sketches and the version Bloom filter from new lake commits."""
    sketches.update_month_sketches(lake, Table(lake.spark, f"{summaries}/months"))
    sketches.VersionBloomFilter(lake.spark, f"{summaries}/versions").update(lake)


@_command
def screen_pulls(pulls: DataFrame, summaries: str, output: str) -> None:
    """Use the Bloom filter to flag pulled versions that may already be in the lake, without reading the lake."""
    sketches.VersionBloomFilter(pulls.sparkSession, f"{summaries}/versions").screen(
        pulls
    ).write.parquet(output)


@_command
def train_model(outcome: str, flag_history: Table, at: datetime, model: str) -> None:
    """Train and save an outcome model using incidents first published before the given time."""
    outcomes.train(
        outcomes.filter_published_before(_OUTCOMES[outcome](flag_history.read()), at),
        model,
    )


@_command
def score_incidents(model: str, flag_history: Table, at: datetime, output: str) -> None:
    """Write a saved model's predicted probability for each incident first published at or after the given time."""
    incidents = outcomes.filter_published_since(
        get_first_versions(flag_history.read()), at
    )
    outcomes.score(PipelineModel.load(model), incidents).select(
        "id", "updated_on", "probability"
    ).write.parquet(output)


@_command
def snapshot(history: Table, at: datetime, output: str) -> None:
    """Write a snapshot of the dataset as published by the portal at the given time."""
    as_of(history.read(), schemas.INCIDENTS, at).write.parquet(output)


@_command
def build_bitemporal(lake: Table, output: str) -> None:
    """Write a bitemporal history that tracks both valid time and system time (load dates)."""
    mending.build_bitemporal(lakes.read_with_archives(lake), Table(lake.spark, output))


@_command
def snapshot_as_known(table: str, at: datetime, known_on: date, output: str) -> None:
    """Write a point-in-time snapshot from a bitemporal history, using only data loaded by the given date."""
    as_known_on(
        Table(build_session(), table).read(), schemas.INCIDENTS, at, known_on
    ).write.parquet(output)


@_command
def stream_flag_history(
    arrivals: str,
    flag_history: Table,
    quarantine: Quarantine,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Merge each pull into the flag history as it arrives."""
    pulls = read_file_stream(flag_history.spark, arrivals, schemas.PULLS)
    loads.refresh_flag_history(
        pulls, flag_history, quarantine, Schedule(checkpoint, interval)
    ).awaitTermination()


@_command
def stream_lake(
    arrivals: str,
    lake: Table,
    quarantine: Quarantine,
    checkpoint: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Append pulled records to the lake as they arrive."""
    pulls = read_file_stream(lake.spark, arrivals, schemas.PULLS, files_per_batch)
    loads.ingest_lake(
        pulls, lake, quarantine, Schedule(checkpoint, interval)
    ).awaitTermination()


@_command
def stream_current(
    arrivals: str,
    current: Table,
    quarantine: Quarantine,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Upsert lake rows into the current table as they are appended."""
    lake_stream = read_file_stream(current.spark, arrivals, schemas.LAKE)
    loads.upsert_current(
        lake_stream, current, quarantine, Schedule(checkpoint, interval)
    ).awaitTermination()


@_command
def stream_warehouse(
    arrivals: str,
    lake: Table,
    current: Table,
    history: Table,
    quarantine: Quarantine,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Load each pull into the lake, current table and interval history as it arrives."""
    pulls = read_file_stream(lake.spark, arrivals, schemas.PULLS)
    loads.load_warehouse(
        pulls, lake, current, history, quarantine, Schedule(checkpoint, interval)
    ).awaitTermination()


@_command
def monitor(
    view: str, arrivals: str, output: str, checkpoint: str, interval: str | None = None
) -> None:
    """Maintain a streaming view of the lake in the output directory."""
    spark = build_session()
    lake_stream = read_file_stream(spark, arrivals, schemas.LAKE)
    _MONITORS[view](spark, output).start(
        lake_stream, Schedule(checkpoint, interval)
    ).awaitTermination()


@_command
def query(name: str, data_dir: str, output: str | None = None) -> None:
    """Run a named query on a data directory and either write the result or show its first rows."""
    result = named_queries()[name](build_session(), data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show()


@_command
def list_queries() -> None:
    """List the named queries and their descriptions."""
    for name, query_fn in named_queries().items():
        print(f"{name}: {inspect.getdoc(query_fn)}")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("afterimage").setLevel(logging.INFO)
    options = vars(_build_parser().parse_args(argv))
    action = _COMMANDS[options.pop("command")]
    declaration = options.pop("declaration") if _opens_record_tables(action) else None
    action(
        **{name: _opened(name, value, declaration) for name, value in options.items()}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("afterimage", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, action in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        for option, parameter in inspect.signature(action).parameters.items():
            settings = dict(
                _OPTIONS[option], required=parameter.default is parameter.empty
            )
            if parameter.default not in (parameter.empty, None, False):
                settings.update(
                    default=parameter.default,
                    help=f"{settings['help']} (default: %(default)s)",
                )
            subparser.add_argument(f"--{option.replace('_', '-')}", **settings)
        if _opens_record_tables(action):
            subparser.add_argument(
                "--declaration",
                help="JSON file that declares the records of tables that are new",
            )
    return parser


def _opens_record_tables(action: Callable[..., None]) -> bool:
    return not _RECORD_TABLES.keys().isdisjoint(inspect.signature(action).parameters)


def _portal(url: str, token_variable: str | None) -> HttpPortal:
    return HttpPortal(
        url, {"X-App-Token": os.environ[token_variable]} if token_variable else {}
    )


def _opened(option: str, value: object, declaration: str | None) -> object:
    """Resolve a path option to its table, quarantine or input DataFrame; return other values unchanged."""
    if option in _RECORD_TABLES and declaration:
        spark = build_session()
        return _RECORD_TABLES[option](
            spark, value, schemas.record_schema(read_declaration(spark, declaration))
        )
    if option in _TABLES:
        return _TABLES[option](build_session(), value)
    if option == "quarantine":
        return Quarantine(build_session(), value)
    if option in ("pulls", "download", "responses"):
        return catalog.read_path(build_session(), value)
    return value
