"""The warehouse: three catalog layers backed by Parquet directories under one root.

Tables are external, so replacing or dropping one deletes no data. Overwrites and appends are
written to a new directory first, and published directories are immutable. Publishing then records
every table's paths in one small release manifest and points the catalog at them. A job that fails
before that leaves the published tables unchanged, and a session without a persistent metastore
recovers them from the manifest.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.concurrency import map_concurrently
from starmart.model import LAYERS, PUBLISHABLE_TABLES, Star
from starmart.sources import files
from starmart.sources.journal import CommitLog
from starmart.sources.layout import write_table
from starmart.sources.scratch import run_folder
from starmart.sources.snapshots import Snapshots
from starmart.sources.tables import MULTI_ROOT_READ_OPTIONS, read_parquet
from starmart.spec import Table

# Maps each table to the directories that hold its data.
TablePaths = dict[Table, list[str]]

# An append that would exceed this many directories for a table compacts all but the first.
MAX_FOLDERS = 32

_log = logging.getLogger(__name__)


class Warehouse:
    """A single-writer warehouse. ``prefix`` namespaces its layers in the catalog."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        if not re.fullmatch(r"[a-z0-9_]*", prefix):
            raise ValueError(
                f"The prefix {prefix!r} may hold only a-z, 0-9 and underscores"
            )
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.prefix = prefix
        self._releases = CommitLog(spark, self.folder("releases", "release"))

    @classmethod
    def open(cls, spark: SparkSession, root: str, prefix: str = "") -> Warehouse:
        """Create any missing layer databases and register the published tables in the catalog."""
        warehouse = cls(spark, root, prefix)
        for layer, description in LAYERS.items():
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {warehouse.layer(layer)} "
                "COMMENT :description LOCATION :path",
                args={"description": description, "path": f"{warehouse.root}/{layer}"},
            )
        warehouse._register(warehouse.published())
        return warehouse

    @classmethod
    def for_run(cls, spark: SparkSession, label: str) -> Warehouse:
        """Create an empty warehouse in the shared directory, with a unique root and prefix."""
        return cls.open(
            spark, run_folder(spark, label), f"run_{uuid.uuid4().hex[:12]}_"
        )

    def layer(self, layer: str) -> str:
        """Return the database name for a layer."""
        return f"{self.prefix}{layer}"

    def qualified(self, table: Table) -> str:
        """Return a table's qualified name in the catalog."""
        return f"{self.layer(table.layer)}.{table.name}"

    def folder(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join((self.root, *parts))

    def output(self, *parts: str) -> Snapshots:
        """Return the snapshots of a dataset stored alongside the tables, such as a report."""
        return Snapshots(self.spark, self.folder(*parts))

    def versions(self, table: Table) -> Snapshots:
        """Return a table's snapshots, where new data is written before it is published."""
        return self.output(table.layer, table.name)

    def quarantine(self, source: Table) -> Snapshots:
        """Return the snapshots of rejected ``source`` rows, one version per load."""
        return self.output("quarantine", source.name)

    def published(self) -> TablePaths:
        """Return the current paths of every published table."""
        manifest = self._releases.latest()

        def resolve_paths(relative_paths: str | list[str]) -> list[str]:
            return list(
                map(
                    self.folder,
                    (
                        [relative_paths]
                        if isinstance(relative_paths, str)
                        else relative_paths
                    ),
                )
            )

        return {
            t: resolve_paths(manifest[t.name])
            for t in PUBLISHABLE_TABLES
            if t.name in manifest
        }

    def read(self, table: Table) -> DataFrame:
        """Read a published table from the catalog by its qualified name."""
        return self.spark.table(self.qualified(table)).select(table.columns)

    def stored(self, table: Table) -> DataFrame:
        """Read a table from the current release. The result is empty if it was never published."""
        return self._read_folders(table, self.published().get(table, []))

    def star(self, prepared_paths: TablePaths | None = None) -> Star:
        """Return a star schema pinned to the current release, overlaid with ``prepared_paths``."""
        table_paths = self.published() | (prepared_paths or {})

        def read_table(table: Table) -> DataFrame:
            if table not in table_paths:
                raise LookupError(f"{table.name} has not been published in {self.root}")
            return self._read_folders(table, table_paths[table])

        return Star(read_table)

    def prepare(self, table_dfs: Mapping[Table, DataFrame]) -> TablePaths:
        """Write new table versions with the declared schemas and layouts, without publishing."""

        def write_version(table: Table) -> list[str]:
            return [
                write_table(
                    table_dfs[table].to(table.schema), table, self.versions(table)
                )
            ]

        return map_concurrently(self.spark, write_version, table_dfs)

    def prepare_additions(self, append_dfs: Mapping[Table, DataFrame]) -> TablePaths:
        """Write rows to append, without publishing, and return each table's full list of paths."""
        published_paths = self.published()
        retained_paths = {table: published_paths.get(table, []) for table in append_dfs}
        table_dfs = dict(append_dfs)
        for table, paths in retained_paths.items():
            if len(paths) >= MAX_FOLDERS:
                prior_appends_df = self._read_folders(table, paths[1:])
                table_dfs[table] = prior_appends_df.union(
                    table_dfs[table].to(table.schema)
                )
                retained_paths[table] = paths[:1]
        return {
            table: retained_paths[table] + new_paths
            for table, new_paths in self.prepare(table_dfs).items()
        }

    def publish(self, table_paths: TablePaths) -> None:
        """Atomically publish ``table_paths``, which must be written under the warehouse root."""

        def to_relative_path(path: str) -> str:
            if not path.startswith(f"{self.root}/"):
                raise ValueError(f"{path} lies outside the warehouse {self.root}")
            return path.removeprefix(f"{self.root}/")

        release_paths = self.published() | table_paths
        manifest_path = self._releases.add(
            {
                t.name: list(map(to_relative_path, release_paths[t]))
                for t in release_paths
            }
        )
        self._register(table_paths)
        _log.info(
            "Published %s in %s",
            ", ".join(table.name for table in table_paths),
            manifest_path,
        )

    def replace(self, table_dfs: Mapping[Table, DataFrame]) -> None:
        """Overwrite tables. The new data may be derived from the tables being replaced."""
        self.publish(self.prepare(table_dfs))

    def append(self, append_dfs: Mapping[Table, DataFrame]) -> None:
        """Atomically append rows to all the given tables, without rewriting the tables."""
        self.publish(self.prepare_additions(append_dfs))

    def _read_folders(self, table: Table, paths: Sequence[str]) -> DataFrame:
        return read_parquet(self.spark, table.schema, *paths).select(table.columns)

    def _register(self, table_paths: TablePaths) -> None:
        catalog = self.spark.catalog

        def register_table(table: Table) -> None:
            name = self.qualified(table)
            path = self._location(table_paths[table])
            if catalog.tableExists(name):
                self.spark.sql(
                    f"ALTER TABLE {name} SET LOCATION :path", args={"path": path}
                )
                return
            # Spark places partition columns last.
            data_cols = (
                column for column in table.columns if column not in table.partitioned_by
            )
            schema = StructType(
                [table.schema[c] for c in (*data_cols, *table.partitioned_by)]
            )
            catalog.createTable(
                name,
                path,
                "parquet",
                schema,
                table.description,
                **MULTI_ROOT_READ_OPTIONS,
            )

        map_concurrently(self.spark, register_table, table_paths)

    def _location(self, paths: Sequence[str]) -> str:
        """Return a table's location: its only path, or a glob matching exactly its paths."""
        alternatives = ",".join(path.removeprefix(f"{self.root}/") for path in paths)
        return paths[0] if len(paths) == 1 else self.folder(f"{{{alternatives}}}")
