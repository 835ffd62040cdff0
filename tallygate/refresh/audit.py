"""Verify a publication by reading back its files.

The gates validate data before it is written. This module reads back every published dataset, so it
also detects a missing part file, an added grant or a manually edited extract.
"""

import logging
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.concurrency import run_concurrently
from tallygate.operators.measures import MEASURES
from tallygate.refresh.publication import (
    KPI_EXTRACT,
    Publication,
    fingerprint_aggregates,
)
from tallygate.schema import CELL
from tallygate.session import limit_task_input_size, scale_shuffle_partitions
from tallygate.sources.records import from_records

logger = logging.getLogger(__name__)

AUDIT_SCHEMA = """dataset string, figure string, expected decimal(28,2), found decimal(28,2),
    passed boolean"""
_STATING_ALL_REVENUE = (
    KPI_EXTRACT,
    "headline",
    "monthly_vs_target",
    "region_scorecard",
)


def verify_publication(publication: Publication) -> DataFrame:
    """Return one row per dataset and metric, comparing the expected and actual values.

    Expected values come from the refresh log and the measure catalog. Every dataset is checked
    against its logged row count and digest. An unreadable dataset produces a single failed row
    with a null ``found`` value.
    """
    spark = publication.folder.spark
    log = publication.log_record()
    audit_tasks = [
        partial(_audit_dataset, publication, logged, log) for logged in log["datasets"]
    ]
    with limit_task_input_size(spark), scale_shuffle_partitions(spark, log["kpi_rows"]):
        records = [
            record
            for results in run_concurrently(spark, audit_tasks)
            for record in results
        ]
    return from_records(spark, records, AUDIT_SCHEMA)


def _audit_dataset(publication: Publication, logged: dict, log: dict) -> list[dict]:
    def build_result(metric: str, expected: object, actual: object) -> dict:
        comparison = {
            "expected": expected,
            "found": actual,
            "passed": expected == actual,
        }
        return {"dataset": logged["name"], "figure": metric, **comparison}

    try:
        df = publication.table(logged["name"])
        metrics = _build_audit_metrics(df, logged, log)
        actuals = df.agg(
            *(F.zeroifnull(aggregate) for _, aggregate in metrics.values())
        ).first()
    except (PySparkException, Py4JJavaError, ValueError):
        logger.warning("%s cannot be read", logged["name"], exc_info=True)
        return [build_result("rows", logged["row_count"], None)]
    return [
        build_result(name, metrics[name][0], value)
        for name, value in zip(metrics, actuals)
    ]


def _build_audit_metrics(
    rows: DataFrame, logged: dict, log: dict
) -> dict[str, tuple[object, Column]]:
    """Map each metric to its expected value and the aggregate that computes its actual value."""
    row_count, digest = fingerprint_aggregates(rows)
    metrics = {
        "rows": (logged["row_count"], row_count),
        "altered": (0, (digest != logged["digest"]).cast("int")),
    }
    if logged["name"] in _STATING_ALL_REVENUE:
        metrics["revenue"] = (
            log["reconciliation"]["published_revenue"],
            F.sum("revenue"),
        )
    if logged["name"] == KPI_EXTRACT:
        metrics["cells"] = (log["kpi_rows"], F.count_distinct(F.struct(*CELL)))
        for measure in MEASURES:
            if measure.quotient:
                is_mismatch = ~measure.of(*measure.quotient).eqNullSafe(
                    F.col(measure.name)
                )
                metrics[f"wrong {measure.title}"] = (0, F.count_if(is_mismatch))
    return metrics
