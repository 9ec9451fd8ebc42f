"""Parquet tables with atomic commits.

Plain Parquet cannot be updated, and overwriting a folder that the same job reads destroys it. Every
write therefore goes to a hidden staging folder, which is then renamed to the next `commit=N` folder.
Committed files are never modified or deleted. This requires a single writer per table and a file
system with atomic folder renames.
"""

import dataclasses
import json
import logging
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from afterimage.operators.conform import conform
from afterimage.operators.joins import broadcast_if_small, lookup
from afterimage.operators.matching import build_key_filter
from afterimage.storage import Folder, observe_counts

# At this many patches, the read-time savings of compaction outweigh its cost.
MAX_PATCHES = 64

# Annotation column that marks rows copied unchanged from earlier commits.
CARRIED_OVER = "_carried_over"

_COMMIT = "commit"
_MANIFEST = "_manifest.json"

CommitMetadata = Mapping[str, object]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Manifest:
    """A table's definition and contents as of one commit.

    The table consists of the commits `base` to `version`, plus the adopted dataset `origin`.
    `patches` lists the commits that supersede earlier rows, each with its scope; `patch_rows` is their
    total row count. If `base` is a rewrite, `rewritten_from` is the last earlier commit that is not one.
    """

    table_id: str
    schema: dict | None
    key: Sequence[str]
    partitions: Mapping[str, str]
    version: int = 0
    base: int = 1
    rewritten_from: int | None = None
    origin: str | None = None
    patches: Sequence[tuple[int, str]] = ()
    patch_rows: int = 0
    notes: CommitMetadata = field(default_factory=dict)

    def changed(self, **changes: object) -> "_Manifest":
        return dataclasses.replace(self, **changes)

    def widened(self, columns: Iterable[StructField]) -> "_Manifest":
        """Return a copy with any missing `columns` added to the schema."""
        current_schema = StructType.fromJson(self.schema)
        new_columns = [
            column for column in columns if column.name not in current_schema.names
        ]
        return self.changed(
            schema=StructType([*current_schema, *new_columns]).jsonValue()
        )

    def partitioned(self, df: DataFrame) -> DataFrame:
        """Add the derived partition columns to `df`."""
        partition_columns = {
            name: F.expr(expression) for name, expression in self.partitions.items()
        }
        return df.withColumns(partition_columns) if partition_columns else df


@dataclass(frozen=True)
class WriteResult:
    """The rows of one write, read back from its files, and their count."""

    rows: DataFrame
    count: int


@dataclass(frozen=True)
class Increment:
    """The rows of a table that a downstream consumer has not processed yet.

    Attributes:
        rows: The rows written since the consumer's checkpoint, or all rows if `is_whole`.
        is_whole: True if there is no checkpoint, or the table was replaced or rewritten with unprocessed rows.
        note: Checkpoint metadata to commit with the consumer's write.
    """

    rows: DataFrame
    is_whole: bool
    note: CommitMetadata


class Table:
    """A table in the folder `path`. The first write creates it.

    Every write validates its rows against the table's schema. It can also commit `notes`, small JSON
    metadata values that let jobs record their progress atomically with their data.

    The arguments after `path` define a new table. An existing table loads its definition from its manifest.

    Args:
        schema: The table's schema; defaults to that of the first write.
        key: The non-null key columns that `patch` upserts on.
        partitions: Partition columns, each with the SQL expression that derives it from a row.
        optional: Declared columns that may be missing from stored or incoming rows; they default to null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        key: Sequence[str] = (),
        partitions: Mapping[str, str] | None = None,
        optional: Sequence[str] = (),
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._declared = {column.name: column for column in schema or ()}
        self._optional = optional
        self._unwritten = _Manifest(
            uuid.uuid4().hex,
            schema and schema.jsonValue(),
            list(key),
            dict(partitions or {}),
        )

    @property
    def path(self) -> str:
        """The table's folder."""
        return self._folder.path

    @property
    def version(self) -> int:
        """The latest commit number; 0 if the table does not exist."""
        return max(
            (int(name.partition("=")[2]) for name in self._commit_names()), default=0
        )

    @property
    def notes(self) -> CommitMetadata:
        """The commit metadata accumulated since the table was last replaced."""
        return self._manifest().notes

    @property
    def schema(self) -> StructType:
        """The table's schema (the declared one before the first write), excluding partition-only columns."""
        return StructType.fromJson(self._manifest().schema)

    @property
    def origin(self) -> str | None:
        """The path of the dataset that the table was adopted from, if any."""
        return (
            self._manifest(1).origin
            if _commit_partition_name(1) in self._commit_names()
            else None
        )

    @property
    def mark(self) -> CommitMetadata:
        """The checkpoint metadata that a consumer commits after processing the table's current version."""
        manifest = self._existing()
        return {_checkpoint_key(manifest): manifest.version}

    def read(
        self, version: int | None = None, annotations: Sequence[StructField] = ()
    ) -> DataFrame:
        """Read a snapshot of the latest version, or an earlier one. Later writes do not affect the result.

        `annotations` includes annotation columns from earlier writes; they are null where a write had none.
        """
        manifest = self._existing(version)
        return self._rows(manifest, manifest.base, annotations)

    def rows_of(self, batch_df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
        """Read any rows that match `batch_df` on `columns` (default: the key), filtering out others at the scan."""
        manifest = self._manifest()
        if not manifest.version:
            return self.read_or_empty()
        if columns and manifest.patches:
            raise ValueError(
                f"{self.path} has patches, so its rows can only be picked by key"
            )
        return self._rows(
            manifest,
            manifest.base,
            only=build_key_filter(batch_df, columns or manifest.key),
        )

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame with its declared schema if it does not exist yet."""
        return (
            self.read()
            if self.version or not self._declared
            else self._no_rows(self._manifest())
        )

    def increment_for(self, consumer: "Table") -> Increment | None:
        """Return the increment that a downstream table has yet to process, or None if it is up to date."""
        manifest = self._existing()
        checkpoint_key = _checkpoint_key(manifest)
        processed_version = consumer.notes.get(checkpoint_key, 0)
        if manifest.rewritten_from and processed_version >= manifest.rewritten_from:
            processed_version = max(processed_version, manifest.base)
        if processed_version == manifest.version:
            return None
        df = self._rows(manifest, max(processed_version + 1, manifest.base))
        return Increment(
            df, processed_version < manifest.base, {checkpoint_key: manifest.version}
        )

    def adopt(self, dataset: str) -> "Table":
        """Create the table from an existing Parquet dataset, which is never copied or modified.

        The schema is taken from the dataset. Columns declared non-nullable stay so for all later writes.
        """
        manifest = self._manifest()
        if manifest.version:
            raise FileExistsError(f"{self.path} already holds a table")
        declared = self._declared
        columns = [
            StructField(
                column.name, column.dataType, declared.get(column.name, column).nullable
            )
            for column in self.spark.read.parquet(dataset).schema
            if column.name in declared or column.name not in manifest.partitions
        ]
        origin = Folder(self.spark, dataset).absolute_path()
        with self._folder.draft() as staging_dir:
            self._publish(
                staging_dir,
                manifest.changed(
                    version=1, schema=StructType(columns).jsonValue(), origin=origin
                ),
            )
        return self

    def append(
        self,
        df: DataFrame,
        notes: CommitMetadata | None = None,
        rows_per_file: int = 0,
        annotations: Sequence[str] = (),
        widen: bool = False,
    ) -> WriteResult:
        """Append rows without deduplicating, in files of at most `rows_per_file` rows (0 for no limit).

        `widen` enables schema evolution: new columns are added to the table and are null in earlier rows.
        """
        manifest = (
            self._next(notes).widened(df.schema.toNullable())
            if widen
            else self._next(notes)
        )
        return self._write(df, manifest, bool(notes), annotations, rows_per_file)

    def patch(
        self, df: DataFrame, notes: CommitMetadata | None = None, scope: str = "true"
    ) -> WriteResult:
        """Upsert `df` by key using merge-on-read, without rewriting any other rows.

        `scope` is a SQL predicate that limits which stored rows with matching keys are superseded.
        Patches accumulate until the table is compacted.
        """
        manifest = self._next(notes)
        if not manifest.key:
            raise ValueError(f"{self.path} has no key to patch by")
        manifest = manifest.changed(
            patches=[*manifest.patches, (manifest.version, scope)]
        )
        if len(manifest.patches) > MAX_PATCHES:
            log.warning(
                "%s has %d patches; compact it to keep reads quick",
                self.path,
                len(manifest.patches),
            )
        return self._write(df, manifest, always=bool(notes))

    def replace(
        self,
        df: DataFrame,
        notes: CommitMetadata | None = None,
        annotations: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> WriteResult:
        """Overwrite the table with `df`. Earlier commit metadata described the old rows and is dropped.

        Args:
            annotations: Columns outside the schema that record what this write did to each row. They
                are kept in its files and in the result, but are not part of the table.
            check: Validates the staged rows before they become visible, and raises to abort the commit.
        """
        manifest = _as_base_manifest(self._next(None), rewritten_from=None).changed(
            notes=dict(notes or {})
        )
        return self._write(
            df, manifest, annotations=annotations, check=check, always=True
        )

    def rewrite(
        self,
        df: DataFrame,
        notes: CommitMetadata | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> WriteResult:
        """Overwrite the table with some or all of its existing rows.

        The rows do not count as new data: commit metadata is preserved, streams skip them, and the
        checkpoints of up-to-date consumers stay valid.
        """
        last = self._existing()
        manifest = _as_base_manifest(
            self._next(notes),
            (last.version == last.base and last.rewritten_from) or last.version,
        )
        return self._write(
            df.withColumn(CARRIED_OVER, F.lit(True)),
            manifest,
            True,
            [CARRIED_OVER],
            check=check,
        )

    def compact(self) -> WriteResult:
        """Rewrite the table as one commit. Earlier commit folders are then only needed for time travel."""
        return self.rewrite(self.read())

    def compact_if_due(self) -> None:
        """Compact the table once it has `MAX_PATCHES` patches. Meant for streams, which have no maintenance window."""
        if len(self._manifest().patches) >= MAX_PATCHES:
            self.compact()

    def superseded_folders(self) -> list[str]:
        """List the commit folders that the current version no longer needs, for a retention policy to act on."""
        base_name = _commit_partition_name(self._manifest().base)
        return [
            self._folder.child(name)
            for name in self._commit_names()
            if name < base_name
        ]

    def _commit_names(self) -> list[str]:
        return sorted(
            name for name in self._folder.names() if name.startswith(f"{_COMMIT}=")
        )

    def _manifest(self, version: int | None = None) -> _Manifest:
        version = self.version if version is None else version
        if version:
            stored = _Manifest(
                **json.loads(
                    self._folder.read_text(
                        f"{_commit_partition_name(version)}/{_MANIFEST}"
                    )
                )
            )
            return stored.widened([self._declared[name] for name in self._optional])
        if any(
            not name.startswith(("_", ".", f"{_COMMIT}="))
            for name in self._folder.names()
        ):
            raise ValueError(
                f"{self.path} holds files but no table; adopt them into a table elsewhere"
            )
        return self._unwritten

    def _existing(self, version: int | None = None) -> _Manifest:
        manifest = self._manifest(version)
        if not manifest.version:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return manifest

    def _next(self, notes: CommitMetadata | None) -> _Manifest:
        manifest = self._manifest()
        return manifest.changed(
            version=manifest.version + 1, notes={**manifest.notes, **(notes or {})}
        )

    def _rows(
        self,
        manifest: _Manifest,
        first: int,
        annotations: Sequence[StructField] = (),
        only: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the commits from `first` onward, apply the `only` filter and drop rows superseded by a later patch."""
        schema = StructType([*StructType.fromJson(manifest.schema), *annotations])
        derived = [name for name in manifest.partitions if name not in schema.names]
        stored_schema = StructType(
            [
                *schema,
                *(self._no_rows(manifest).select(*derived).schema if derived else ()),
            ]
        )

        def scan(commits: Sequence[int]) -> DataFrame:
            reader = self.spark.read.schema(
                StructType([*stored_schema, StructField(_COMMIT, IntegerType())])
            )
            return reader.option("basePath", self.path).parquet(
                *[self._commit_path(version) for version in commits]
            )

        commits = range(first, manifest.version + 1)
        if manifest.origin and first == manifest.base:
            origin_df = self.spark.read.schema(schema).parquet(manifest.origin)
            df = manifest.partitioned(origin_df).withColumn(_COMMIT, F.lit(first))
            if commits[1:]:
                df = df.unionByName(scan(commits[1:]))
        else:
            df = scan(commits)

        df = only(df)
        patches = {
            version: scope for version, scope in manifest.patches if version > first
        }
        for scope in sorted(set(patches.values())):
            patch_versions = [
                version for version in patches if patches[version] == scope
            ]
            df = _drop_superseded_rows(df, only(scan(patch_versions)), manifest, scope)
        return df.select(*stored_schema.names)

    def _no_rows(self, manifest: _Manifest) -> DataFrame:
        row = F.lit(None).cast(StructType.fromJson(manifest.schema))
        return manifest.partitioned(
            self.spark.range(1).limit(0).select(row.alias("row")).select("row.*")
        )

    def _write(
        self,
        df: DataFrame,
        manifest: _Manifest,
        always: bool,
        annotations: Sequence[str] = (),
        rows_per_file: int = 0,
        check: Callable[[DataFrame], None] | None = None,
    ) -> WriteResult:
        """Stage and commit `df`. An empty write is committed only if it creates the table or `always` is set."""
        if manifest.schema is None:
            columns = [
                StructField(column.name, column.dataType)
                for column in df.drop(*annotations).schema
            ]
            manifest = manifest.changed(
                schema=StructType(columns).toNullable().jsonValue()
            )
        if missing := [name for name in self._optional if name not in df.columns]:
            df = df.withColumns(
                {
                    name: F.lit(None).cast(self._declared[name].dataType)
                    for name in missing
                }
            )
        df = manifest.partitioned(
            conform(df, StructType.fromJson(manifest.schema), annotations)
        )
        reader = self.spark.read.schema(df.schema)
        observed_df, observation = observe_counts(df, written=F.lit(True))
        with self._folder.draft() as staging_dir:
            writer = observed_df.write.option("maxRecordsPerFile", rows_per_file)
            writer.parquet(
                self._folder.child(staging_dir),
                mode="append",
                partitionBy=list(manifest.partitions),
            )
            count = observation.get["written"]
            if not (count or always or manifest.version == 1):
                return WriteResult(df.limit(0), 0)
            if check:
                check(reader.parquet(self._folder.child(staging_dir)))
            is_patch = manifest.version in dict(manifest.patches)
            self._publish(
                staging_dir,
                manifest.changed(patch_rows=manifest.patch_rows + count * is_patch),
            )
        return WriteResult(
            reader.parquet(self._commit_path(manifest.version)).select(*df.columns),
            count,
        )

    def _publish(self, staging_dir: str, manifest: _Manifest) -> None:
        self._folder.write_text(
            f"{staging_dir}/{_MANIFEST}", json.dumps(asdict(manifest))
        )
        self._folder.rename(staging_dir, _commit_partition_name(manifest.version))

    def _commit_path(self, version: int) -> str:
        return self._folder.child(_commit_partition_name(version))


def _as_base_manifest(manifest: _Manifest, rewritten_from: int | None) -> _Manifest:
    return manifest.changed(
        base=manifest.version,
        rewritten_from=rewritten_from,
        origin=None,
        patches=[],
        patch_rows=0,
    )


def _checkpoint_key(manifest: _Manifest) -> str:
    return f"table {manifest.table_id}"


def _drop_superseded_rows(
    df: DataFrame, patches: DataFrame, manifest: _Manifest, scope: str
) -> DataFrame:
    latest_patches_df = patches.groupBy(*manifest.key).agg(
        F.max(_COMMIT).alias(_COMMIT)
    )
    patched_keys_df = broadcast_if_small(latest_patches_df, manifest.patch_rows).alias(
        "patched"
    )
    key_conditions = [f"kept.`{name}` = patched.`{name}`" for name in manifest.key]
    join_conditions = [*key_conditions, f"kept.{_COMMIT} < patched.{_COMMIT}", scope]
    return lookup(
        df.alias("kept"),
        patched_keys_df,
        [F.expr(condition) for condition in join_conditions],
        "left_anti",
    )


def _commit_partition_name(version: int) -> str:
    return f"{_COMMIT}={version:08d}"
