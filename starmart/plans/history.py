"""Maintain an SCD Type 2 history of creature stats for point-in-time reporting."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starmart.functions.logic import timestamp_ntz_literal
from starmart.model import (
    BIGINT,
    FACTS,
    INCOMING_ROW_ID,
    REJECTED_STATS,
    STAT_VERSIONS,
    STATS_HISTORY,
    TRACKED_COLUMNS,
    Star,
)
from starmart.operators.periods import build_validity_periods, filter_valid_at
from starmart.operators.upsert import newest
from starmart.plans.maintenance import validate_stats
from starmart.sources.scratch import materialize, scratch_scope
from starmart.sources.warehouse import Warehouse


@scratch_scope()
def begin_history(warehouse: Warehouse, facts: DataFrame) -> None:
    """Reset the history, using ``facts`` as the initial versions."""
    versions = facts.withColumn(INCOMING_ROW_ID, lit(None).cast(BIGINT))
    empty_rejected_df = versions.limit(0).withColumn("rule", lit(""))
    warehouse.replace(
        {
            STAT_VERSIONS: versions,
            REJECTED_STATS: empty_rejected_df,
            STATS_HISTORY: _build_history(versions),
        }
    )


@scratch_scope()
def record_revisions(warehouse: Warehouse, offers: DataFrame) -> None:
    """Atomically add a batch of incoming stats to the history, skipping rows already recorded.

    All versions are retained, because a late-arriving row can turn a no-op version into a real
    change. Validity periods are recomputed only for the creatures in the batch.
    """
    valid_df, rejected_df = validate_stats(offers)
    affected_ids = materialize(valid_df.select("creature_id").distinct(), "revised")
    existing_versions = warehouse.stored(STAT_VERSIONS).join(
        affected_ids, "creature_id", "semi"
    )
    unchanged_history = warehouse.stored(STATS_HISTORY).join(
        affected_ids, "creature_id", "anti"
    )
    additions = {
        STAT_VERSIONS: valid_df.join(existing_versions, INCOMING_ROW_ID, "anti"),
        REJECTED_STATS: rejected_df.join(
            warehouse.stored(REJECTED_STATS), INCOMING_ROW_ID, "anti"
        ),
    }
    history = {
        STATS_HISTORY: unchanged_history.unionByName(
            _build_history(existing_versions.unionByName(valid_df))
        )
    }
    warehouse.publish(
        warehouse.prepare_additions(additions) | warehouse.prepare(history)
    )


def star_as_of(warehouse: Warehouse, as_of: datetime) -> Star:
    """Return the published model with the facts valid at ``as_of``, for use with any report."""
    star = warehouse.star()
    facts = filter_valid_at(
        star[STATS_HISTORY], timestamp_ntz_literal(as_of)
    ).withColumns({"stat_id": col("creature_id"), "loaded_at": col("valid_from")})
    return Star(
        lambda table: facts.select(FACTS.columns) if table is FACTS else star[table]
    )


def _build_history(versions: DataFrame) -> DataFrame:
    """Deduplicate versions by creature and load timestamp, then build their validity periods.

    The latest incoming row takes precedence; an initial fact is used only if there is none.
    """
    deduplicated_df = newest(
        versions, ["creature_id", "loaded_at"], [INCOMING_ROW_ID, "stat_id"]
    )
    return build_validity_periods(
        deduplicated_df, ["creature_id"], "loaded_at", TRACKED_COLUMNS
    )
