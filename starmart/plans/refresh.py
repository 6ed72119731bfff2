"""Full refresh: build the star schema from staging and validate it before publishing."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from starmart.concurrency import map_concurrently, run_concurrently
from starmart.frames import collect_bounded
from starmart.model import (
    ABILITIES,
    BANDS,
    CREATURES,
    FACTS,
    GENERATIONS,
    CREATURE_ABILITY_BRIDGE,
    MODEL_TABLES,
    STAGING,
    TYPES,
    Star,
)
from starmart.operators.bands import Bands
from starmart.operators.constraints import validate_tables
from starmart.operators.dimensions import build_dimension
from starmart.operators.screening import (
    VIOLATED_RULES,
    IS_VALID,
    invalid_rows,
    valid_rows,
)
from starmart.plans import modelling
from starmart.sources.journal import CommitLog
from starmart.sources.layout import write_table
from starmart.sources.snapshots import Snapshots
from starmart.sources.warehouse import TablePaths, Warehouse
from starmart.spec import Table

MAX_GENERATIONS = 1_000

_ROW_HASH = "row_hash"

_log = logging.getLogger(__name__)


class RefreshValidationError(RuntimeError):
    """The refresh failed validation. The previously published model is unchanged."""


class Refresh:
    """A full refresh of the model, run as resumable steps.

    Each step checkpoints its output in a build and is skipped once that output is complete. A new
    refresh, in any session, resumes the warehouse's unfinished build if the inputs are identical,
    and otherwise starts a new one. Pass ``build_id`` to select a build explicitly; inputs that differ
    from its original ones then raise an error. A build is invisible to readers until :meth:`publish`.

    Invalid staging rows are quarantined with the rules they violate. If ``strict``, the first
    invalid row fails the refresh instead.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        staging: DataFrame,
        generations: DataFrame,
        bands: DataFrame,
        *,
        build_id: str | None = None,
        load_time: datetime | None = None,
        strict: bool = False,
    ):
        self.warehouse = warehouse
        self.staging = staging
        self.generations = generations
        self.bands = bands
        self.load_time = load_time
        self.strict = strict
        self._named_build = build_id
        self._progress = CommitLog(
            warehouse.spark, warehouse.folder("builds", "progress")
        )

    @cached_property
    def build_id(self) -> str:
        """The id of this refresh's build. The first access starts a new build if needed."""
        build_id = self._named_build or self._progress.latest().get("unfinished")
        if not build_id or not self._fits(build_id):
            if self._named_build:
                raise RefreshValidationError(
                    f"The build {build_id} was begun on other inputs"
                )
            build_id = uuid.uuid4().hex
        self._manifest(build_id).add(self._small_inputs)
        self._progress.add({"unfinished": build_id})
        return build_id

    def run(self, alongside: TablePaths | None = None) -> Star:
        """Run the remaining steps and return the published model."""
        _log.info(
            "Refreshing %s under the build id %s", self.warehouse.root, self.build_id
        )
        validated = self.screen()
        self.build_dimensions(validated)
        self.build_facts(validated)
        return self.publish(validated, alongside)

    def screen(self) -> DataFrame:
        """Cast and validate the staging rows. Later steps read the result, not the raw strings."""
        output = self._output("screened")
        if not output.current_path():
            output.write(self._screening, partition_by=[IS_VALID])
        validated = output.read(self._screening.schema)
        if self.strict and (
            row := invalid_rows(validated).select("raw_id", VIOLATED_RULES).first()
        ):
            raise RefreshValidationError(
                f"Staged row {row.raw_id} breaks {', '.join(row[VIOLATED_RULES])}"
            )
        return validated

    def build_dimensions(self, validated: DataFrame) -> None:
        """Write the five dimensions."""
        valid_df = valid_rows(validated)
        self._build(
            {
                CREATURES: lambda: modelling.build_creature_rows(valid_df),
                TYPES: lambda: build_dimension(
                    modelling.extract_type_names(valid_df), "type_id"
                ),
                ABILITIES: lambda: build_dimension(
                    modelling.extract_ability_names(valid_df), "ability_id"
                ),
                GENERATIONS: lambda: self.generations,
                BANDS: lambda: self.bands,
            }
        )

    def build_facts(self, validated: DataFrame) -> None:
        """Write the fact and bridge tables, using keys from the dimensions already written."""
        valid_df = valid_rows(validated)
        dimensions = self.warehouse.star(self._folders(TYPES, ABILITIES))
        self._build(
            {
                FACTS: lambda: modelling.build_fact_rows(valid_df, dimensions[TYPES]),
                CREATURE_ABILITY_BRIDGE: lambda: modelling.build_link_rows(
                    valid_df, dimensions[ABILITIES]
                ),
            }
        )

    def publish(
        self, validated: DataFrame, alongside: TablePaths | None = None
    ) -> Star:
        """Validate the build, replace the quarantine, then publish all seven tables in one release.

        Prepared tables passed as ``alongside``, such as staging, are included in the same release.
        """
        table_paths = {**(alongside or {}), **self._folders(*MODEL_TABLES)}
        star = self.warehouse.star(table_paths)
        invalid_df = invalid_rows(validated)
        validation, staged_count, invalid_count = run_concurrently(
            self.warehouse.spark,
            lambda: validate_tables(star.frames()),
            self.staging.count,
            invalid_df.count,
        )
        if validation.breaches:
            raise RefreshValidationError(
                f"The model breaks its rules: {'; '.join(sorted(validation.breaches))}"
            )
        if (
            not staged_count - invalid_count
            == validation.sizes[CREATURES]
            == validation.sizes[FACTS]
        ):
            raise RefreshValidationError(
                f"{staged_count - invalid_count} valid rows don't reconcile: {validation.sizes}"
            )
        self.warehouse.quarantine(STAGING).write(invalid_df)
        self.warehouse.publish(table_paths)
        self._progress.add({"published": self.build_id})
        return star

    @cached_property
    def _bands(self) -> Bands:
        return Bands.read(self.bands)

    @cached_property
    def _small_inputs(self) -> dict:
        """All build inputs except staging, whose row hashes are stored with the validated rows."""
        generations = collect_bounded(self.generations, MAX_GENERATIONS, "generations")
        return {
            "generations": sorted(map(str, generations)),
            "bands": list(map(str, self._bands.bands)),
            "load_time": str(self.load_time),
        }

    @cached_property
    def _screening(self) -> DataFrame:
        passthrough = [_row_hash().alias(_ROW_HASH)]
        return modelling.screen(
            self.staging, self.generations, self._bands, self.load_time, passthrough
        )

    def _fits(self, build_id: str) -> bool:
        """Return whether everything a build has stored was derived from this refresh's inputs."""
        if self._manifest(build_id).latest() not in ({}, self._small_inputs):
            return False
        output = self.warehouse.output("builds", build_id, "screened")
        if not output.current_path():
            return True
        stored_checksum = _checksum(output.read(self._screening.schema), col(_ROW_HASH))
        return stored_checksum == _checksum(self.staging, _row_hash())

    def _manifest(self, build_id: str) -> CommitLog:
        return CommitLog(
            self.warehouse.spark, self.warehouse.folder("builds", build_id, "inputs")
        )

    def _output(self, name: str) -> Snapshots:
        return self.warehouse.output("builds", self.build_id, name)

    def _folders(self, *tables: Table) -> TablePaths:
        return {table: [self._output(table.name).current_path()] for table in tables}

    def _build(self, builders: Mapping[Table, Callable[[], DataFrame]]) -> None:
        def build_table(table: Table) -> None:
            write_table(
                builders[table]().to(table.schema), table, self._output(table.name)
            )

        pending_tables = (
            table for table in builders if not self._output(table.name).current_path()
        )
        map_concurrently(self.warehouse.spark, build_table, pending_tables)


def _row_hash() -> Column:
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_args = ", ".join(f"{name}, isnull({name})" for name in STAGING.columns)
    return expr(f"xxhash64({hash_args})")


def _checksum(df: DataFrame, row_hash: Column) -> Row:
    return df.agg(count("*"), F.sum(row_hash.cast("decimal(38,0)"))).first()
