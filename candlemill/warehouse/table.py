"""A Parquet table with atomic commits.

Spark's built-in overwrite deletes the old files before the new ones exist. Here each change is written to
a new Parquet folder, then committed through a small manifest that lists the table's folders. A job that
fails before writing its manifest leaves the table unchanged. The manifest also stores commit metadata
(`marks`), such as the last load applied, so data and progress stay consistent. Concurrent writers are
not supported.
"""

import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from candlemill.files import HadoopFileSystem
from candlemill.warehouse.journal import Journal

CommitMetadata = Mapping[str, Any]
PartitionFolders = dict[str, list[str]]

UNPARTITIONED = "all"


class MissingTableError(LookupError):
    """Raised when a table was never created or has been dropped."""


class EmptyBatchError(ValueError):
    """Raised when a job that requires rows receives an empty batch."""


@dataclass(frozen=True)
class Manifest:
    """A table snapshot: either its data folders by partition or a view definition."""

    schema: dict | None = None
    parts: PartitionFolders = field(default_factory=dict)
    view: dict[str, str] | None = None
    marks: CommitMetadata = field(default_factory=dict)


class Table:
    """The table or view stored under `path`.

    Writers may partition a table, for example by month, and later overwrite individual partitions.
    """

    def __init__(self, spark: SparkSession, path: str, fs: HadoopFileSystem):
        self.spark = spark
        self.path = path
        self._files = fs
        self._journal = Journal(fs, f"{path}/manifests")

    def exists(self) -> bool:
        """Return whether the table has been created and not dropped since."""
        _, manifest = self._head()
        return manifest.schema is not None or manifest.view is not None

    def mark(self, key: str, default: Any = None) -> Any:
        """Return the latest commit metadata value for `key`, or `default` if it is not set."""
        _, manifest = self._head()
        return manifest.marks.get(key, default)

    def parts(self) -> set[str]:
        """Return the names of the table's current partitions."""
        _, manifest = self._head()
        return set(manifest.parts)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `partitions`. Later commits don't affect the result."""
        manifest = self._existing()
        if manifest.view:
            return self.spark.sql(
                manifest.view["query"], source=self._source(manifest).read()
            )
        selected = {
            name: folders
            for name, folders in manifest.parts.items()
            if partitions is None or name in partitions
        }
        return self._scan(StructType.fromJson(manifest.schema), selected)

    def read_sql(self) -> str:
        """Return a SQL query equivalent to `read`, for defining a view in Spark's catalog."""
        manifest = self._existing()
        if manifest.view:
            return manifest.view["query"].format(
                source=f"({self._source(manifest).read_sql()})"
            )
        fields = StructType.fromJson(manifest.schema).fields
        typed_nulls = ", ".join(
            f"CAST(NULL AS {column.dataType.simpleString()}) `{column.name}`"
            for column in fields
        )
        columns = ", ".join(f"`{column.name}`" for column in fields)
        scans = (
            f"SELECT {columns} FROM parquet.`{folder}`"
            for folder in _folders(manifest.parts)
        )
        return " UNION ALL ".join([f"SELECT {typed_nulls} WHERE false", *scans])

    def replace(
        self,
        df: DataFrame,
        *,
        part: Column | None = None,
        allow_empty: bool = True,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the whole table with `df`, partitioned by `part`."""
        version, previous = self._head()
        observation = Observation()
        partitions = self._write(
            df if allow_empty else df.observe(observation, count("*").alias("rows")),
            part,
        )
        if not allow_empty and not observation.get["rows"]:
            raise EmptyBatchError(
                f"refusing to replace {self.path} with an empty batch"
            )
        self._commit(
            version,
            Manifest(
                df.schema.jsonValue(),
                partitions,
                marks={**previous.marks, **(marks or {})},
            ),
        )

    def update(
        self,
        df: DataFrame,
        *,
        part: Column | None = None,
        replacing: Collection[str],
        marks: CommitMetadata | None = None,
    ) -> None:
        """Drop the partitions in `replacing` and append `df` in a single atomic commit."""
        version, previous = self._head()
        if (
            previous.schema
            and StructType.fromJson(previous.schema).simpleString()
            != df.schema.simpleString()
        ):
            raise ValueError(
                f"rows of {df.schema.simpleString()} don't fit the table at {self.path}"
            )
        partitions = {
            name: folders
            for name, folders in previous.parts.items()
            if name not in replacing
        }
        for name, folders in self._write(df, part).items():
            partitions[name] = partitions.get(name, []) + folders
        self._commit(
            version,
            Manifest(
                df.schema.jsonValue(),
                partitions,
                marks={**previous.marks, **(marks or {})},
            ),
        )

    def append(
        self,
        df: DataFrame,
        *,
        part: Column | None = None,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Append `df`, creating the table if it does not exist."""
        self.update(df, part=part, replacing=(), marks=marks)

    def compact(self, max_folders: int) -> None:
        """Compact each partition that appends have spread over more than `max_folders` folders."""
        _, manifest = self._head()
        for name, folders in manifest.parts.items():
            if len(folders) > max_folders:
                self.update(self.read([name]), part=lit(name), replacing=[name])

    def record(self, marks: CommitMetadata) -> None:
        """Record progress in a metadata-only commit."""
        version, previous = self._head()
        self._commit(
            version,
            Manifest(
                previous.schema,
                previous.parts,
                previous.view,
                {**previous.marks, **marks},
            ),
        )

    def adopt(self, path: str, schema: StructType) -> None:
        """Register existing Parquet data as the table's content. The files are never copied or modified."""
        version, _ = self._head()
        self._commit(
            version,
            Manifest(
                schema.jsonValue(),
                {UNPARTITIONED: [HadoopFileSystem(self.spark, path).absolute(path)]},
            ),
        )

    def define_view(self, query: str, source: "Table") -> None:
        """Define a view that runs `query` on every read, with `{source}` bound to that table's latest snapshot."""
        version, _ = self._head()
        self._commit(version, Manifest(view={"query": query, "source": source.path}))

    def drop(self) -> None:
        """Drop the table and clear its commit metadata. This is a no-op if the table does not exist."""
        if self.exists():
            version, _ = self._head()
            self._commit(version, Manifest())

    def unused_folders(self, retention: timedelta) -> list[str]:
        """List the data folders unreferenced for at least `retention`, so storage-level cleanup can expire them.

        If no job or reader runs longer than that, these are safe to delete even while jobs are running.
        """
        recent_folders = (
            folder
            for content in self._journal.recent(retention)
            for folder in _folders(content["parts"])
        )
        referenced = {folder.partition("/part=")[0] for folder in recent_folders}
        candidates = (
            name
            for name in self._files.names(f"{self.path}/data")
            if name < _time_prefix(ago=retention)
        )
        return [
            folder
            for name in candidates
            if (folder := f"{self.path}/data/{name}") not in referenced
        ]

    def _head(self) -> tuple[int, Manifest]:
        version, content = self._journal.read()
        return version, Manifest(**content)

    def _commit(self, base_version: int, manifest: Manifest) -> None:
        self._journal.write(base_version, asdict(manifest))

    def _existing(self) -> Manifest:
        _, manifest = self._head()
        if manifest.schema is None and manifest.view is None:
            raise MissingTableError(f"there is no table at {self.path}")
        return manifest

    def _source(self, manifest: Manifest) -> "Table":
        return Table(self.spark, manifest.view["source"], self._files)

    def _scan(self, schema: StructType, partitions: PartitionFolders) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*_folders(partitions))

    def _write(self, df: DataFrame, part: Column | None) -> PartitionFolders:
        folder = f"{self.path}/data/{_time_prefix()}-{uuid.uuid4().hex}"
        if part is None:
            df.write.parquet(folder)
            return {UNPARTITIONED: [folder]}
        df.withColumn("part", part.cast("string")).write.partitionBy("part").parquet(
            folder
        )
        return {
            name.removeprefix("part="): [f"{folder}/{name}"]
            for name in self._files.names(folder)
        }


def _time_prefix(ago: timedelta = timedelta(0)) -> str:
    """Return the timestamp prefix for a data folder name, since object stores don't track folder timestamps."""
    return f"{datetime.now(UTC) - ago:%Y%m%dT%H%M%S%f}"


def _folders(partitions: PartitionFolders) -> list[str]:
    return [folder for folders in partitions.values() for folder in folders]
