"""Registry of the named audits and analyses for a published warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from starmart.model import STAGING, Star
from starmart.plans import audit, integrity, reconciliation, reports
from starmart.sources.warehouse import Warehouse

Report = Callable[[Star], DataFrame]


def _staging_report(report: Callable[[DataFrame], DataFrame]) -> Report:
    return lambda tables: report(tables[STAGING])


NAMED_REPORTS: dict[str, Report] = {
    **{name: _staging_report(report) for name, report in audit.AUDITS.items()},
    "layer_row_counts": lambda tables: reconciliation.layer_row_counts(
        tables[STAGING], tables
    ),
    "model_rule_report": integrity.rule_report,
    "model_consistency_audit": reconciliation.model_consistency,
    **reports.REPORTS,
}


def run_report(
    warehouse: Warehouse, name: str, type_name: str | None = reports.FEATURED_TYPE
) -> DataFrame:
    """Run one of ``NAMED_REPORTS`` on the current release. Only ``type_summary`` takes a type."""
    if name == reports.type_summary.__name__:
        return reports.type_summary(warehouse.star(), type_name)
    return NAMED_REPORTS[name](warehouse.star())
