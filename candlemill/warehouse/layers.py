"""Warehouse tables grouped into layers. Each layer is a directory and can be registered as a catalog schema."""

import re
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from candlemill.files import HadoopFileSystem
from candlemill.scratch import create_scratch_dir
from candlemill.warehouse.table import Table

RAW = "raw"
STAGING = "staging"
ANALYTICS = "analytics"
SNAPSHOTS = "snapshots"
QUALITY = "quality"

_NAME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


def _validate_name(name: str) -> str:
    if not _NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a valid name for a layer or table")
    return name


def resolve_layer(layer: str | None) -> str:
    """Return the trimmed and validated layer name without adding a prefix, or `raw` if `layer` is None."""
    return RAW if layer is None else _validate_name(layer.strip())


class Warehouse:
    """The layers and tables under `location`, a directory that must be accessible to all executors.

    If no location is given, a temporary warehouse is created in the cluster's shared directory for the
    lifetime of the application.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        location = location or create_scratch_dir(spark, "warehouse")
        self.spark = spark
        self.files = HadoopFileSystem(spark, location)
        self.root = self.files.absolute(location)

    def table(self, layer: str | None, name: str) -> Table:
        """Return a handle to the named table, whether or not it exists yet."""
        return Table(
            self.spark,
            f"{self.root}/{resolve_layer(layer)}/{_validate_name(name)}",
            self.files,
        )

    def publish(self, layer: str | None, name: str, df: DataFrame) -> DataFrame:
        """Atomically overwrite a table with `df` and return the stored data."""
        table = self.table(layer, name)
        table.replace(df)
        return table.read()

    def create_layer(self, layer: str | None) -> str:
        """Create the layer if it is missing and return its resolved name."""
        layer = resolve_layer(layer)
        self.files.make_folder(f"{self.root}/{layer}")
        return layer

    def layers(self) -> list[str]:
        return self.files.names(self.root)

    def tables(self, layer: str | None) -> list[str]:
        """List the names of a layer's tables and views, excluding dropped and uncommitted ones."""
        return [
            name for name in self._folders(layer) if self.table(layer, name).exists()
        ]

    def listing(self) -> dict[str, list[str]]:
        """Return a mapping from each layer to its table names."""
        return {layer: self.tables(layer) for layer in self.layers()}

    def unused_folders(self, retention: timedelta) -> list[str]:
        """List the data directories of table versions replaced, dropped or abandoned at least `retention` ago."""
        tables = (
            self.table(layer, name)
            for layer in self.layers()
            for name in self._folders(layer)
        )
        return [
            folder for table in tables for folder in table.unused_folders(retention)
        ]

    def register_in_catalog(self) -> None:
        """Register each table's current version as a catalog view that `spark.sql` can query as `layer.name`."""
        for layer, names in self.listing().items():
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS `{layer}` LOCATION :path",
                {"path": f"{self.root}/{layer}"},
            )
            for name in names:
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW `{layer}`.`{name}` AS {self.table(layer, name).read_sql()}"
                )

    def _folders(self, layer: str | None) -> list[str]:
        return self.files.names(f"{self.root}/{resolve_layer(layer)}")
