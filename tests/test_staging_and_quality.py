import math

import pytest

from tallygate.operators import quality
from tallygate.operators.quality import BLOCKING, WARNING, Check, CheckScope
from tallygate.operators.staging import (
    VALIDATION_RULES,
    ValidationRule,
    dropped_rows,
    quarantine,
    stage,
)
from tallygate.sources import feeds
from tests.support import to_multiset, column, make_dataframe, make_sale
from tests.worked_example import SALES, sources


def get_failed_checks(report_df) -> dict[str, int]:
    return {
        row.check_name: row.failed_rows for row in report_df.collect() if not row.passed
    }


def test_staging_deduplicates_and_keeps_only_valid_rows():
    staged_df = stage(sources().sales).drop("month")
    assert to_multiset(staged_df) == dict.fromkeys(
        [SALES[0], SALES[3], SALES[4], SALES[5]], 1
    )


def test_staging_is_idempotent_and_independent_of_partitioning():
    raw_df = sources().sales
    assert (
        to_multiset(stage(stage(raw_df)))
        == to_multiset(stage(raw_df.repartition(7)))
        == to_multiset(stage(raw_df))
    )


def test_loosely_typed_rows_are_staged_after_conforming_to_schema():
    schema = (
        "note string, order_date string, region string, department string, revenue double, "
        "profit double, order_count bigint, data_source string"
    )
    rows = [
        ("", "2026-01-05", "West", "Retail", x, 20.0, 1, "POS")
        for x in (100.004, math.nan)
    ]
    assert to_multiset(stage(feeds.SALES.conform(make_dataframe(schema, rows)))) == {
        (*make_sale(), "2026-01"): 1
    }


def test_quarantine_reports_first_failed_rule_and_preserves_raw_rows():
    padded_sale = make_sale(region=" West ", orders=-3)
    assert to_multiset(quarantine(sources([padded_sale, padded_sale]).sales)) == {
        (*SALES[6], "missing OrderDate"): 1,
        (*SALES[7], "negative Revenue"): 1,
        (*SALES[8], "negative Orders"): 1,
        (*padded_sale, "negative Orders"): 2,
    }


def test_custom_rule_quarantines_failing_rows():
    rules = (*VALIDATION_RULES, ValidationRule("unknown source", "data_source = 'POS'"))
    raw_df = sources().sales
    assert stage(raw_df, rules).count() == 3
    assert column(quarantine(raw_df, rules), "reason").count("unknown source") == 1


def test_row_counts_reconcile_with_raw_input():
    raw_df = sources().sales
    assert quality.reconcile_row_counts(raw_df).first().asDict() == {
        "raw_rows": 11,
        "staged_rows": 4,
        "rejected_rows": 3,
        "duplicate_rows": 2,
        "unclassified_rows": 2,
        "kpi_rows": 3,
    }
    dropped_counts_df = dropped_rows(raw_df).groupBy("cause").sum("dropped_rows")
    assert dict(dropped_counts_df.collect()) == {"duplicate": 2, "unclassified": 2}


def test_worked_example_produces_only_warnings():
    raw_df, targets_df, _ = sources()
    report_df = quality.run_checks(raw_df, targets_df).orderBy("ordinal")
    assert column(report_df, "failed_rows") == [1, 2, 1, 0, 0, 0, 0, 1]


@pytest.mark.parametrize(
    ("rows", "check"),
    [
        ([make_sale(region=None), make_sale(department="  ")], quality.NULL_KEYS),
        ([make_sale(revenue=101), make_sale(by="ERP")], quality.DUPLICATE_GRAIN),
        (
            [make_sale("2026-01-06", profit=101), make_sale("2026-01-07", profit=100)],
            quality.PROFIT_OVER_REVENUE,
        ),
    ],
)
def test_each_blocking_check_detects_only_its_own_violation(rows, check):
    raw_df, targets_df, _ = sources(rows)
    blocking_df = quality.run_checks(raw_df, targets_df).filter(
        f"severity = '{BLOCKING}'"
    )
    assert get_failed_checks(blocking_df) == {check.name: 1}


def test_negative_staged_revenue_is_detected_without_staging_rule():
    raw_df, targets_df, _ = sources()
    without_revenue_rule = VALIDATION_RULES[:1]
    report_df = quality.run_checks(raw_df, targets_df, rules=without_revenue_rule)
    assert get_failed_checks(report_df)[quality.STAGED_NEGATIVE_REVENUE.name] == 1


def test_raw_duplicate_count_is_whitespace_sensitive_but_staging_is_not():
    padded_keys = [(" A", "B"), (" A", "B"), ("A ", "B"), ("A", " B")]
    raw_df = make_dataframe(
        "sales_ops",
        [
            make_sale(region=region, department=department)
            for region, department in padded_keys
        ],
    )
    totals = quality.summarize_profile(
        quality.profile_cells(raw_df, sources().targets)
    ).first()
    assert (totals.raw_repeats, totals.duplicate_rows, totals.staged_rows) == (1, 3, 1)


def test_custom_checks_are_supported_at_every_scope():
    checks = [
        Check(
            "no_orders",
            "null orders",
            WARNING,
            CheckScope.RAW_ROW,
            "order_count IS NULL",
        ),
        Check("losses", "loss", WARNING, CheckScope.STAGED_ROW, "profit < 0"),
        Check(
            "lone_days", "unconfirmed", WARNING, CheckScope.DAY_KEY, "staged_rows < 2"
        ),
        Check(
            "zero_plan", "zero target", BLOCKING, CheckScope.CELL, "revenue_target = 0"
        ),
    ]
    raw_df, targets_df, _ = sources()
    failed_checks = get_failed_checks(quality.run_checks(raw_df, targets_df, checks))
    assert failed_checks == {
        "null orders": 1,
        "loss": 1,
        "unconfirmed": 4,
        "zero target": 1,
    }
