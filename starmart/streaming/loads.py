"""Streaming loads: CSV records into staging, staging into the star schema, and stats upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import ArrayType, StructType

from starmart.concurrency import run_concurrently
from starmart.model import (
    ABILITIES,
    BANDS,
    BIGINT,
    CREATURES,
    CSV_RECORDS,
    FACTS,
    GENERATIONS,
    INCOMING_TABLES,
    CREATURE_ABILITY_BRIDGE,
    INCOMING_ROW_ID,
    STAGED_COLUMNS,
    STAGING,
    PROCESSED_RECORDS,
    TEXT,
    TYPES,
    Star,
)
from starmart.operators.bands import Bands
from starmart.operators.dimensions import merge_dimension
from starmart.operators.screening import (
    VIOLATED_RULES,
    invalid_rows,
    materialize_validated,
    valid_rows,
)
from starmart.operators.upsert import newest
from starmart.plans import modelling
from starmart.plans.landing import filter_new_records
from starmart.plans.maintenance import FACT_KEY, FACT_VERSION, validate_stats
from starmart.sources.csv_files import parse_records
from starmart.spec import Table
from starmart.streaming.job import StreamJob
from starmart.streaming.sinks import AtomicBatchSink, UpsertSink


class CsvLanding(StreamJob):
    """Ingest a stream of CSV records into staging, exactly once per (file_name, record_no).

    Rows are stamped with their delivery time, and their IDs continue across micro-batches. The job
    deduplicates against its own outputs and keeps no other state, because Spark's streaming
    deduplication would shuffle every copy of a record, including its body, to one task.
    """

    _LANDED = STAGING.schema.add("file_name", TEXT).add("record_no", BIGINT)
    _IDS_USED = StructType().add("last_id", BIGINT)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._outputs = AtomicBatchSink(spark, f"{folder}/outputs")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._outputs.writing(batch_id) as outputs:
            last_id_row = outputs.read("ids_used", self._IDS_USED).first()
            last_id = last_id_row.last_id if last_id_row else 0
            new_records_df = filter_new_records(
                batch_df, outputs.read("taken", PROCESSED_RECORDS.schema)
            )
            parsed_df, rejected_df, processed_keys_df = parse_records(
                new_records_df, STAGED_COLUMNS
            )
            metadata_cols = {
                "raw_id": col("row_no") + last_id,
                "loaded_at": col("delivered_at"),
            }
            last_id_df = parsed_df.agg((last_id + count("*")).alias("last_id"))
            run_concurrently(
                self.spark,
                lambda: outputs.add(
                    "staging", parsed_df.withColumns(metadata_cols).to(self._LANDED)
                ),
                lambda: outputs.add("quarantine", rejected_df),
                lambda: outputs.add("taken", processed_keys_df),
                lambda: outputs.replace("ids_used", last_id_df),
            )

    def staging(self) -> DataFrame:
        """Return the ingested rows: the staging columns plus ``file_name`` and ``record_no``."""
        return self._outputs.current().read("staging", self._LANDED)

    def quarantine(self) -> DataFrame:
        """Return the rejected records, each with its ``body`` and rejection ``reason``."""
        return self._outputs.current().read(
            "quarantine", CSV_RECORDS.schema.add("reason", TEXT)
        )


class ModelLoad(StreamJob):
    """Load a stream of staged rows into an initially empty star schema.

    Each micro-batch appends its creature, fact and bridge rows, and merges new members into the two
    small dimensions. It commits atomically, so readers never see an orphaned foreign key.
    """

    _QUARANTINED = STAGING.schema.add(VIOLATED_RULES, ArrayType(TEXT))

    def __init__(
        self, spark: SparkSession, folder: str, generations: DataFrame, bands: DataFrame
    ):
        super().__init__(spark, folder)
        self._given = {GENERATIONS: generations, BANDS: bands}
        self._outputs = AtomicBatchSink(spark, f"{folder}/outputs")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = modelling.screen(
            batch_df, self._given[GENERATIONS], Bands.read(self._given[BANDS])
        )
        validated_df = materialize_validated(validated_df)
        valid_df = valid_rows(validated_df)

        with self._outputs.writing(batch_id) as outputs:

            def update_dimension(table: Table, names_df: DataFrame) -> DataFrame:
                existing_df = outputs.read(table.name, table.schema)
                return outputs.replace(
                    table.name,
                    merge_dimension(existing_df, names_df, *table.primary_key),
                )

            def append_facts() -> None:
                types_df = update_dimension(
                    TYPES, modelling.extract_type_names(valid_df)
                )
                outputs.add(FACTS.name, modelling.build_fact_rows(valid_df, types_df))

            def append_bridge_rows() -> None:
                abilities_df = update_dimension(
                    ABILITIES, modelling.extract_ability_names(valid_df)
                )
                outputs.add(
                    CREATURE_ABILITY_BRIDGE.name,
                    modelling.build_link_rows(valid_df, abilities_df),
                )

            run_concurrently(
                self.spark,
                append_facts,
                append_bridge_rows,
                lambda: outputs.add(
                    CREATURES.name, modelling.build_creature_rows(valid_df)
                ),
                lambda: outputs.add("quarantine", invalid_rows(validated_df)),
            )

    def star(self) -> Star:
        """Return the star schema as of the latest committed micro-batch."""
        outputs = self._outputs.current()

        def read_table(table: Table) -> DataFrame:
            if table in self._given:
                return self._given[table]
            return outputs.read(table.name, table.schema)

        return Star(read_table)

    def quarantine(self) -> DataFrame:
        """Return the invalid staged rows, with the rules they violate."""
        return self._outputs.current().read("quarantine", self._QUARANTINED)


class StatsUpsert(StreamJob):
    """Upsert a stream of incoming stats into a fact table, keeping each creature's latest version.

    ``facts`` is the initial table; it is copied when the job first runs. The current facts are
    exposed in the catalog as ``view``.
    """

    _OFFERS = INCOMING_TABLES[FACTS]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        facts: DataFrame,
        view: str | None = None,
    ):
        super().__init__(spark, folder)
        self.view = view or self.default_view("current_stats")
        self._rejected = AtomicBatchSink(spark, f"{folder}/rejected")
        initial_df = facts.withColumn(INCOMING_ROW_ID, lit(None).cast(BIGINT)).to(
            self._OFFERS.schema
        )
        self._table = UpsertSink(
            spark, f"{folder}/facts", self.view, initial_df, FACT_KEY, FACT_VERSION
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = validate_stats(batch_df)
        with self._rejected.writing(batch_id) as outputs:
            run_concurrently(
                self.spark,
                lambda: outputs.add("quarantine", rejected_df),
                lambda: self._table.merge(
                    newest(valid_df, FACT_KEY, FACT_VERSION), batch_id
                ),
            )

    def compact(self) -> None:
        self._table.compact()

    def facts(self) -> DataFrame:
        """Return the fact table with each row's source ``offer_id``, null for initial rows."""
        return self._table.read()

    def quarantine(self) -> DataFrame:
        """Return the rejected incoming rows, each with the ``rule`` it violates."""
        return self._rejected.current().read(
            "quarantine", self._OFFERS.schema.add("rule", TEXT)
        )
