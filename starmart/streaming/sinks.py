"""Idempotent ``foreachBatch`` sinks: replaying a batch does not duplicate its output."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.sources import files
from starmart.sources.journal import CommitLog
from starmart.sources.tables import read_parquet, save_and_read_parquet

FOLDERS_PER_MERGE = 8


class ManifestSnapshot:
    """The datasets in one manifest, each mapped to its folders and their batch counts."""

    def __init__(
        self, spark: SparkSession, root: str, listed: dict[str, dict[str, int]]
    ):
        self.spark = spark
        self.root = root
        self.listed = listed

    def folders(self, name: str) -> list[str]:
        """Return the folder paths of a dataset, oldest first."""
        return [f"{self.root}/{folder}" for folder in self.listed.get(name, {})]

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a dataset, or return an empty DataFrame if it was never written."""
        return read_parquet(self.spark, schema, *self.folders(name))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a dataset with ``df`` and return the stored rows."""
        self.listed[name] = {self._write(name, df): 1}
        return self.read(name, df.schema)

    def add(self, name: str, df: DataFrame) -> None:
        """Append a batch of rows to a dataset.

        Uses tiered compaction: folders with the same batch count are merged into the next tier,
        so the folder count and write amplification are logarithmic in the number of batches.
        """
        folders, num_batches = dict(self.listed.get(name, {})), 1
        while list(folders.values()).count(num_batches) == FOLDERS_PER_MERGE - 1:
            merge_paths = [
                f"{self.root}/{folder}"
                for folder in folders
                if folders[folder] == num_batches
            ]
            df = df.unionByName(read_parquet(df.sparkSession, df.schema, *merge_paths))
            folders = {
                folder: count
                for folder, count in folders.items()
                if count != num_batches
            }
            num_batches *= FOLDERS_PER_MERGE
        self.listed[name] = {**folders, self._write(name, df): num_batches}

    def _write(self, name: str, df: DataFrame) -> str:
        folder = f"{name}/{uuid.uuid4().hex}"
        save_and_read_parquet(df, f"{self.root}/{folder}")
        return folder


class AtomicBatchSink:
    """A sink that commits each batch's changes to a streaming job's datasets atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self._manifests = CommitLog(spark, f"{self.folder}/manifests/manifest")

    def current(self) -> ManifestSnapshot:
        """Return the snapshot as of the last committed batch."""
        return ManifestSnapshot(
            self.spark, self.folder, self._manifests.latest().get("after", {})
        )

    @contextmanager
    def writing(self, batch_id: int | None = None) -> Iterator[ManifestSnapshot]:
        """Yield a snapshot to modify, and commit it if the block exits without an exception.

        A replayed batch starts from the same snapshot as its first attempt. Without a
        ``batch_id``, the change is committed as part of the last batch.
        """
        manifest = {
            "batch_id": None,
            "before": {},
            "after": {},
        } | self._manifests.latest()
        if batch_id not in (None, manifest["batch_id"]):
            manifest |= {"batch_id": batch_id, "before": manifest["after"]}
        base_datasets = manifest["after" if batch_id is None else "before"]
        snapshot = ManifestSnapshot(self.spark, self.folder, dict(base_datasets))
        yield snapshot
        self._manifests.add(manifest | {"after": snapshot.listed})


class UpsertSink:
    """A table with the latest version of each key, registered in the catalog as ``view``.

    Uses merge-on-read to avoid rewriting a large table for every small batch: each batch stores
    only its own changes, and the view merges them with the base table. The changes are compacted
    into the base table by :meth:`compact`, and automatically every ``rewrite_every`` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        view: str,
        initial: DataFrame,
        keys: Sequence[str],
        version: Sequence[str],
        rewrite_every: int = 16,
    ):
        self.spark = spark
        self.view = view
        self.schema = initial.schema.toNullable()
        self.keys = keys
        self.version = version
        self.rewrite_every = rewrite_every
        self._outputs = AtomicBatchSink(spark, folder)
        if not self._outputs.current().listed:
            with self._outputs.writing() as snapshot:
                snapshot.replace("table", initial)
        self._publish()

    def merge(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert one batch of new and updated rows."""
        with self._outputs.writing(batch_id) as snapshot:
            snapshot.add("changes", changes_df.to(self.schema))
            if sum(snapshot.listed["changes"].values()) >= self.rewrite_every:
                self._rewrite(snapshot)
        self._publish()

    def compact(self) -> None:
        """Compact pending changes into the base table. Must not run concurrently with a batch."""
        with self._outputs.writing() as snapshot:
            self._rewrite(snapshot)
        self._publish()

    def read(self) -> DataFrame:
        """Read the table with all committed batches applied."""
        return self.spark.table(self.view)

    def _rewrite(self, snapshot: ManifestSnapshot) -> None:
        if "changes" in snapshot.listed:
            snapshot.replace("table", self.spark.sql(self._query(snapshot)))
            del snapshot.listed["changes"]

    def _publish(self) -> None:
        query = self._query(self._outputs.current())
        self.spark.sql(
            f"CREATE OR REPLACE VIEW IDENTIFIER(:view) AS {query}", {"view": self.view}
        )

    def _query(self, snapshot: ManifestSnapshot) -> str:
        """Build the merge query. Unchanged rows avoid a shuffle if the changes can be broadcast."""

        def build_scan_sql(name: str) -> str:
            paths = (path.replace("`", "``") for path in snapshot.folders(name))
            return " UNION ALL ".join(
                f"SELECT * FROM parquet.`{path}`" for path in paths
            )

        if "changes" not in snapshot.listed:
            return build_scan_sql("table")
        base = f"({build_scan_sql('table')}) AS old"
        changes = f"({build_scan_sql('changes')}) AS new"
        join_condition = " AND ".join(f"old.{key} <=> new.{key}" for key in self.keys)
        return f"""
            SELECT * FROM {base} ANTI JOIN {changes} ON {join_condition}
            UNION ALL
            SELECT winner.* FROM (
                SELECT max_by(struct(*), struct({", ".join(self.version)})) AS winner
                FROM (
                    SELECT * FROM {base} SEMI JOIN {changes} ON {join_condition}
                    UNION ALL SELECT * FROM {changes}
                )
                GROUP BY {", ".join(self.keys)}
            )
        """
