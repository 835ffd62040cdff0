from decimal import Decimal

import pytest

from tallygate.operators import measures, reports
from tallygate.operators.kpis import (
    register_views,
    monthly_kpis,
    report_order,
    build_ungated_datasets,
)
from tallygate.operators.measures import Grain, GrainError, Measure, evaluate
from tallygate.operators.reconciliation import reconcile, find_unreconciled_cells
from tallygate.operators.staging import stage
from tallygate.schema import CELL, DAY_KEY
from tests.support import to_multiset, column, make_dataframe, money, make_sale, target
from tests.worked_example import sources


def numbers(*values) -> tuple:
    return tuple(map(money, values))


def build_staging_and_kpis(sales=(), targets=()):
    raw_df, targets_df, _ = sources(sales, targets)
    return stage(raw_df), monthly_kpis(stage(raw_df), targets_df)


def test_kpi_rows_match_catalog_definitions():
    _, kpis = build_staging_and_kpis()
    assert kpis.orderBy(report_order()).collect() == [
        ("2026-01", "East", "Wealth", *numbers(0, 0, 0, None, None, 0, None)),
        (
            "2026-01",
            "West",
            "Retail",
            *numbers(200.01, 15, 2, 0.075, 100.01, 200, 1.0001),
        ),
        ("2026-02", "West", "Retail", *numbers(50, None, 2, None, 25, None, None)),
    ]


def test_dashboard_excludes_targets_without_sales_but_self_service_includes_them():
    staged, kpis = build_staging_and_kpis()
    columns = ["revenue", "revenue_target", "revenue_attainment"]
    assert reports.headline(kpis).select(columns).first() == numbers(
        250.01, 200, 1.2501
    )
    assert evaluate(staged, sources().targets).select(columns).first() == numbers(
        250.01, 500, 0.5
    )


def test_self_service_matches_kpi_table_for_cells_with_sales():
    staged, kpis = build_staging_and_kpis()
    assert to_multiset(
        evaluate(staged, sources().targets, CELL).dropna(subset="revenue")
    ) == to_multiset(kpis)


def test_filter_applies_to_both_sales_and_targets():
    staged, _ = build_staging_and_kpis()
    result = evaluate(
        staged, sources().targets, filters={"month": ["2026-02", "2026-03", "soon"]}
    )
    assert result.select("revenue", "revenue_target").first() == numbers(50, 300)


def test_evaluates_custom_measure_from_definition():
    ratio_columns = ("profit", "order_count")
    per_order = Measure(
        "per_order", "Profit per Order", "Sales Ops", Grain.DAY, ratio_columns
    )
    result = evaluate(
        build_staging_and_kpis()[0], by=["data_source"], measures=[per_order]
    )
    assert dict(result.collect()) == {"POS": Decimal("3.75"), "ERP": None}


@pytest.mark.parametrize(
    "question",
    [
        {"by": DAY_KEY, "measures": [measures.ATTAINMENT]},
        {"by": DAY_KEY, "measures": [measures.REVENUE_PER_ORDER]},
        {"by": ["data_source"], "measures": [measures.TARGET]},
        {"filters": {"order_date": ["2026-01-05"]}},
    ],
)
def test_rejects_queries_finer_than_measure_grain(question):
    with pytest.raises(GrainError):
        evaluate(build_staging_and_kpis()[0], sources().targets, **question)


def test_duplicate_target_inflates_revenue_and_fails_reconciliation():
    assert reconcile(*build_staging_and_kpis()).first() == (
        *numbers(250.01, 250.01),
        True,
    )
    staged, kpis = build_staging_and_kpis(targets=[target()])
    assert reconcile(staged, kpis).first() == (*numbers(250.01, 450.02), False)


@pytest.mark.parametrize(
    ("published", "passed"), [(10.04, True), (10.05, False), (9.95, False)]
)
def test_reconciliation_tolerance_is_exclusive(published, passed):
    dfs = [
        make_dataframe("revenue decimal(18,2)", [numbers(amount)])
        for amount in (10, published)
    ]
    assert reconcile(*dfs).first().passed is passed


def test_cell_missing_from_kpi_table_is_reported_as_unreconciled():
    staged, kpis = build_staging_and_kpis()
    unreconciled = find_unreconciled_cells(
        staged, kpis.filter("month = '2026-01'"), sources().targets
    )
    assert unreconciled.collect() == [
        ("2026-02", "West", "Retail", 0, *numbers(50, 0, -50))
    ]


def test_scorecard_breaks_revenue_ties_by_first_month_then_region_nulls_last():
    ties = [make_sale("2026-02-01", region) for region in ("b", None, "B")] + [
        make_sale(region="z")
    ]
    scorecard = reports.region_scorecard(build_staging_and_kpis(ties)[1]).orderBy(
        "position"
    )
    assert column(scorecard, "region") == ["West", "z", "B", "b", None, "East"]


def test_register_views_replaces_existing_views(spark):
    raw, targets, _ = sources()
    register_views(build_ungated_datasets(raw, targets))
    register_views(build_ungated_datasets(raw.filter("region = 'East'"), targets))
    views = ["stg_sales_ops", "stg_rejected", "fact_kpi_monthly"]
    assert [spark.table(view).count() for view in views] == [1, 3, 1]
