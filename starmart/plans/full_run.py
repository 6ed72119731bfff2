"""Run the end-to-end pipeline, from a CSV delivery to the reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from starmart.concurrency import run_concurrently
from starmart.model import STAGING
from starmart.plans import audit, publishing, reconciliation, reports
from starmart.plans.access_paths import colocate_by_creature
from starmart.plans.landing import build_landing_tables
from starmart.plans.refresh import Refresh
from starmart.sources.csv_files import Delivery
from starmart.sources.warehouse import Warehouse


def run_full_pipeline(
    warehouse: Warehouse,
    delivery: Delivery,
    generations: DataFrame,
    bands: DataFrame,
    *,
    load_time: datetime | None = None,
    strict: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Stage the delivery, rebuild the model, and write the audit and the standard reports.

    This is a full refresh, so the result does not depend on existing warehouse contents. Staging
    and the model are published atomically, so a rejected load changes neither. Blank habitats are
    filled in staging only afterwards, so they stay null in the model. With ``buckets``, the reports
    share a bucketed copy of the model that joins without shuffles. Returns the power-by-type report.
    """
    landing_paths = warehouse.prepare(build_landing_tables(delivery, load_time, strict))
    staging = warehouse.star(landing_paths)[STAGING]
    star = Refresh(warehouse, staging, generations, bands, strict=strict).run(
        alongside=landing_paths
    )
    publishing.publish_analyses(warehouse)
    if buckets:
        star = colocate_by_creature(warehouse, buckets)

    def write_audit(name: str, report: DataFrame) -> DataFrame:
        return warehouse.output("audit", name).write(report)

    run_concurrently(
        warehouse.spark,
        lambda: write_audit("scorecard", audit.audit_staging(warehouse, staging)),
        lambda: write_audit(
            "layer_row_counts", reconciliation.layer_row_counts(staging, star)
        ),
        lambda: reports.write_reports(star, warehouse.folder("reports")),
    )
    power_by_type = publishing.read_view(warehouse, "power_by_type")
    return power_by_type.orderBy(desc("mean_total"), "type_name")
