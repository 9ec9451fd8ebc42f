"""Small-file operations on any file system Spark uses, and shared scratch space."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Folder:
    """A folder on any Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def absolute_path(self) -> str:
        """Return the fully qualified path, which is valid from any working directory."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def names(self) -> list[str]:
        """List the names of the folder's entries."""
        root = self._hadoop_path(self.path)
        if not self._files.exists(root):
            return []
        return [entry.getPath().getName() for entry in self._files.listStatus(root)]

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file; it must not already exist."""
        stream = self._files.create(self._entry(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the target already exists."""
        target = self._entry(new_name)
        if self._files.exists(target):
            raise FileExistsError(self.child(new_name))
        if not self._files.rename(self._entry(name), target):
            raise OSError(f"could not rename {self.child(name)} to {new_name}")

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield the name of a new staging subfolder that Spark's readers skip. It is deleted on exit unless renamed."""
        name = self._make(f"_draft-{uuid.uuid4().hex}")
        try:
            yield name
        finally:
            self._files.delete(self._entry(name), True)

    def transient(self) -> str:
        """Return the path of a new temporary subfolder that is deleted when the application exits."""
        name = self._make(f"afterimage-{uuid.uuid4().hex}")
        self._files.deleteOnExit(self._entry(name))
        return self.child(name)

    def _make(self, name: str) -> str:
        self._files.mkdirs(self._entry(name))
        return name

    def _entry(self, name: str) -> JavaObject:
        return self._hadoop_path(self.child(name))


def shared_folder(spark: SparkSession) -> Folder:
    """The folder for intermediate results that `spark.checkpoint.dir` names.

    Only a local session may leave that unset: on a cluster, executors could not reach a temporary
    folder of the submitting machine.
    """
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="afterimage-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder inside the shared folder. It is deleted when the application exits."""
    return shared_folder(spark).transient()


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to shared scratch space and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer the
    actual size of an intermediate result.
    """
    return _written_to(rows, scratch_folder(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize rows for the duration of a `with` block, so that long-running jobs do not accumulate files."""
    folder = shared_folder(rows.sparkSession)
    with folder.draft() as name:
        yield _written_to(rows, folder.child(name))


@contextmanager
def materialized_by(rows: DataFrame, column: str) -> Iterator[DataFrame]:
    """Like `materialized`, but partition by `column` so that filters on it can prune partitions.

    The write sorts by that column. Rebalancing keeps that sort out of the upstream tasks, splits
    skewed values across tasks of the advisory size, and keeps the file count per partition low.
    """
    spark = rows.sparkSession
    folder = shared_folder(rows.sparkSession)
    with folder.draft() as name:
        rows.hint("rebalance", column).write.parquet(
            folder.child(name), mode="append", partitionBy=column
        )
        yield spark.read.schema(rows.schema).parquet(folder.child(name)).select(
            *rows.columns
        )


def observe_counts(
    rows: DataFrame, **conditions: Column
) -> tuple[DataFrame, Observation]:
    """Return the rows and an observation that counts matches per condition once they are written."""
    observation = Observation()
    return (
        rows.observe(
            observation,
            *[F.count_if(cond).alias(name) for name, cond in conditions.items()],
        ),
        observation,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows for reuse across the actions in a `with` block. Lost partitions are recomputed."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _written_to(rows: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
