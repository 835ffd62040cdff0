"""Edge-case tests for each job, using small inputs and hand-computed expected results.

All users are fictitious.
"""

from collections import Counter
from datetime import date

import pytest

from tallygate.plans.catalog import jobs
from tests.support import to_multiset, parse_utc_timestamp, record, make_sale, target

ANA, BEN = "ana@example.com", "ben@example.com"
WEST = ("West", "Retail")
DUPLICATE_GRAIN_CHECK = "staging: duplicate grain (Date+Region+Department)"


@pytest.fixture
def run(spark, write_tables):
    def run_job(name: str, **tables: list[tuple]) -> Counter:
        return to_multiset(jobs()[name](spark, write_tables(tables)))

    return run_job


def rows(*expected: tuple) -> Counter:
    return Counter(expected)


def january_date(day: int) -> date:
    return date(2026, 1, day)


def make_revision(revision_id: int, at: str, amount, **cell: str) -> tuple:
    return revision_id, parse_utc_timestamp(at), *target(amount=amount, **cell)


def make_request(request_id: int, user, region, month=None, at="2026-02-01") -> tuple:
    return request_id, parse_utc_timestamp(at), user, month, region


def test_request_for_all_regions_returns_only_granted_regions(run):
    sales = [make_sale(), make_sale("2026-02-01", revenue=7), make_sale(region="East")]
    requests = [
        make_request(1, ANA, None),
        make_request(1, ANA, None),
        make_request(2, ANA, "West", "2026-02"),
    ]
    requests += [
        make_request(3, ANA, "West", "1999-01"),
        make_request(4, ANA, "East"),
        make_request(5, BEN, "West"),
    ]
    requests += [make_request(6, None, "West")]
    grants = [(ANA, "West"), (ANA, "West"), (BEN, "*"), (None, "West")]
    actual = run(
        "rls_request_batch", sales_ops=sales, user_region=grants, kpi_requests=requests
    )
    denied = [(request_id, False, 0, 0, 0) for request_id in (4, 5, 6)]
    assert actual == rows(
        (1, True, 2, 107, 2), (2, True, 1, 7, 1), (3, True, 0, 0, 0), *denied
    )


def test_access_audit_flags_grant_as_both_duplicate_and_unknown_region(run):
    grants = [(ANA, "west"), (ANA, "west"), (None, "West"), (None, "West")]
    assert run(
        "rls_access_audit", sales_ops=[make_sale(), make_sale()], user_region=grants
    ) == rows(
        ("repeated grant", ANA, "west", 2),
        ("unknown region", ANA, "west", 2),
        ("incomplete grant", None, "West", 2),
        ("region without viewer", None, "West", 1),
    )


def test_access_change_applies_to_request_with_same_timestamp(run):
    noon = "2026-02-01T12:00"
    changes = [
        (9, parse_utc_timestamp(noon), ANA, "West", False),
        (8, parse_utc_timestamp(noon), ANA, "West", True),
    ]
    requests = [make_request(1, ANA, "West", at="2026-02-01T11:59:59.999999")]
    requests += [
        make_request(2, ANA, "West", at=noon),
        make_request(3, ANA, None),
        make_request(4, None, "West"),
    ]
    tables = {
        "user_region": [(ANA, "West")],
        "access_changes": changes,
        "kpi_requests": requests,
    }
    expected = rows((1, True, None), (2, False, 9), (4, False, None))
    assert run("rls_access_as_of", **tables) == expected


def test_user_dashboard_total_excludes_unauthorized_regions(run):
    sales = [
        make_sale(revenue=4_000, profit=1_000),
        make_sale(region="East", revenue=9_000_000),
    ]
    targets = [target(amount=5_000), target(region="East", amount=1)]
    display_values = ("$4K", "$1K", "$5K", "25.0%", "80.0%", "bad")
    actual = run(
        "rls_dashboard",
        sales_ops=sales,
        kpi_targets=targets,
        user_region=[(ANA, "West")],
    )
    items = [("total", None), ("month", "2026-01"), ("region", "West")]
    assert actual == rows(*((ANA, *item, *display_values) for item in items))


def test_daily_kpis_sum_distinct_rows_and_round_half_away_from_zero(run):
    sales = [
        make_sale(profit="-0.01"),
        make_sale(region=" West", profit="-0.01"),
        make_sale(profit=None),
    ]
    assert run("kpi_daily", sales_ops=sales) == rows(
        (january_date(5), *WEST, 200, -0.01, 2, -0.0001)
    )


def test_subtotals_count_sales_once_and_sum_all_target_rows(run):
    targets = [target(), target(), target(department=None, amount=100)]
    actual = run("kpi_any_grain", sales_ops=[make_sale()], kpi_targets=targets)
    assert actual.total() == 12
    assert actual >= rows(
        ("total", None, None, None, 100, 20, 1, 0.2, 100, 500, 0.2),
        ("department", None, None, "Retail", 100, 20, 1, 0.2, 100, 400, 0.25),
        ("department", None, None, None, None, None, None, None, None, 100, None),
    )


def test_catalog_includes_null_values(run):
    values = [
        ("Revenue", 100, "Finance"),
        ("Profit", None, "Finance"),
        ("Profit Margin", None, "Finance"),
        ("Orders", 3, "Sales Ops"),
        ("Revenue per Order", 33.33, "Business Analytics"),
        ("Revenue Attainment", None, "Business Analytics"),
    ]
    actual = run("kpi_catalog_values", sales_ops=[make_sale(profit=None, orders=3)])
    assert actual == rows(
        *(("2026-01", *WEST, *value, "fact_kpi_monthly") for value in values)
    )


def test_attainment_definitions_disagree_when_department_has_no_sales(run):
    targets = [target(amount=100), target(department="Trade", amount=25)]
    actual = run(
        "kpi_definition_comparison", sales_ops=[make_sale()], kpi_targets=targets
    )
    assert actual == rows(("2026-01", "West", 100, 100, 125, 1, 0.8, True))


def test_period_growth_does_not_fall_back_to_older_month(run):
    revenues = {"2025-01": 80, "2025-12": 0, "2026-01": 100, "2026-03": 50}
    sales = [
        make_sale(f"{month}-01", revenue=revenue) for month, revenue in revenues.items()
    ]
    assert run("kpi_period_growth", sales_ops=sales) == rows(
        ("2025-01", *WEST, 80, None, None, None, None),
        ("2025-12", *WEST, 0, None, None, None, None),
        ("2026-01", *WEST, 100, 0, 80, None, 0.25),
        ("2026-03", *WEST, 50, None, None, None, None),
    )


def test_ytd_resets_each_year_and_excludes_targets_for_months_without_sales(run):
    sales = [
        make_sale("2025-12-01"),
        make_sale("2026-01-01", profit=None),
        make_sale("2026-03-01"),
    ]
    targets = [target(f"2026-0{month}") for month in (1, 2, 3)]
    assert run("kpi_year_to_date", sales_ops=sales, kpi_targets=targets) == rows(
        ("2025-12", *WEST, 100, 20, None, 0.2, None),
        ("2026-01", *WEST, 100, None, 200, None, 0.5),
        ("2026-03", *WEST, 200, 20, 400, 0.1, 0.5),
    )


def test_rolling_window_covers_current_and_27_preceding_days(run):
    sales = [
        make_sale(january_date(day), revenue=day, profit=None) for day in (1, 28, 29)
    ]
    assert run("kpi_rolling_28_days", sales_ops=sales) == rows(
        ("West", january_date(1), 1, 1, None, 1, None, 1),
        ("West", january_date(28), 2, 29, None, 2, None, 14.5),
        ("West", january_date(29), 2, 57, None, 2, None, 28.5),
    )


def test_restatement_includes_only_changed_cells_in_reported_months(run):
    records = [
        record(2, "2026-02-01", profit=None),
        record(1, "2026-02-01", revenue=900),
    ]
    records += [
        record(3, "2026-02-01", region="East"),
        record(4, "2026-02-01", region="North"),
    ]
    records += [record(5, "2026-02-02", day="2026-02-01")]
    sales = [make_sale(), make_sale(region="East")]
    assert run(
        "kpi_restatement_diff", sales_ops=sales, sales_deliveries=records
    ) == rows(
        ("2026-01", *WEST, "restated", 100, 100, 20, None, 1, 1),
        ("2026-01", "North", "Retail", "added", None, 100, None, 20, None, 1),
    )


def test_pacing_compares_against_rounded_prorated_target(run):
    sales = [
        make_sale(january_date(1), revenue="6.45"),
        make_sale(january_date(31), revenue="193.54"),
    ]
    targets = [target(), target(amount=5)]
    assert run("target_pacing_daily", sales_ops=sales, kpi_targets=targets) == rows(
        (january_date(1), *WEST, 6.45, 200, 6.45, True, False),
        (january_date(31), *WEST, 199.99, 200, 200, False, False),
    )


def test_revision_creates_version_only_if_latest_for_timestamp_and_amount_changes(run):
    revisions = [
        make_revision(1, "2026-01-01", 900),
        make_revision(2, "2026-01-01", 200),
    ]
    revisions += [
        make_revision(4, "2026-01-02", None),
        make_revision(3, "2026-01-03", None),
    ]
    assert run(
        "target_history", kpi_targets=[target()], target_revisions=revisions
    ) == rows(
        ("2026-01", *WEST, 1, 200, None, None, parse_utc_timestamp("2026-01-02")),
        ("2026-01", *WEST, 2, None, 4, parse_utc_timestamp("2026-01-02"), None),
    )


def test_target_as_of_close_excludes_revision_at_start_of_next_month(run):
    revisions = [make_revision(1, "2026-02-01", 100)]
    revisions += [make_revision(2, "2026-01-31T23:59:59.999999", None, region="East")]
    sales = [make_sale(), make_sale(region="East")]
    targets = [target(), target(region="East")]
    actual = run(
        "target_as_of_close",
        sales_ops=sales,
        kpi_targets=targets,
        target_revisions=revisions,
    )
    assert actual == rows(
        ("2026-01", *WEST, 100, 200, 100, False, True),
        ("2026-01", "East", "Retail", 100, None, None, None, None),
    )


def test_equal_revenue_meets_target_and_targets_without_sales_are_excluded(run):
    targets = [target(amount=100), target(region="East"), target("2026-02")]
    sales = [make_sale(), make_sale("2025-12-31")]
    actual = run("report_monthly_vs_target", sales_ops=sales, kpi_targets=targets)
    assert actual == rows(("2025-12", 1, 100, 0, True), ("2026-01", 2, 100, 100, True))


def test_shortfall_share_denominator_includes_rows_outside_top_ten(run):
    regions = "aABCDEFGHIJ"
    sales = [make_sale(region=name) for name in regions]
    targets = [target(region=name) for name in regions]
    assert run("report_top_shortfalls", sales_ops=sales, kpi_targets=targets) == rows(
        *(
            ("2026-01", regions[rank], "Retail", rank, 100, 200, 100, 0.0909)
            for rank in range(1, 11)
        )
    )


def test_miss_streak_spans_years_and_ends_at_met_target_or_missing_month(run):
    months = [
        "2025-11",
        "2025-12",
        "2026-01",
        "2026-02",
        "2026-03",
        "2026-04",
        "2026-06",
    ]
    targets = [
        target(month, amount=100 if month == "2026-02" else 101) for month in months
    ]
    sales = [make_sale(f"{month}-01") for month in months]
    actual = run("report_miss_streaks", sales_ops=sales, kpi_targets=targets)
    assert actual == rows((*WEST, "2025-11", "2026-01", 3, 3))


def test_revenue_bridge_effects_sum_to_revenue_change(run):
    sales = [make_sale(orders=3), make_sale("2026-02-01", revenue=150, orders=4)]
    sales += [
        make_sale(department="Old", revenue=10),
        make_sale("2026-02-01", department=None, revenue=7),
    ]
    actual = run("report_revenue_bridge", sales_ops=[*sales, make_sale("2026-04-01")])
    assert actual == rows(("2026-02", "West", 110, 157, 7, -10, 33.33, 16.67))


def test_equal_rounded_margins_share_rank(run):
    amounts = {
        "A": (1_000, "200.01"),
        "B": (100, 20),
        "C": (900, 0),
        "D": (0, 0),
        "E": (5, None),
    }
    sales = [
        make_sale(january_date(5), region, "Retail", *pair)
        for region, pair in amounts.items()
    ]
    assert run("report_peer_benchmark", sales_ops=sales) == rows(
        ("2026-01", "A", "Retail", 0.2, 0.11, 3, 1),
        ("2026-01", "B", "Retail", 0.2, 0.11, 3, 1),
        ("2026-01", "C", "Retail", 0, 0.11, 3, 3),
    )


def test_failures_group_by_trimmed_region_with_null_month_for_missing_dates(run):
    sales = [
        make_sale(),
        make_sale(region=" West", profit=101),
        make_sale(None, "East"),
        make_sale(None, "East"),
    ]
    assert run("quality_by_region", sales_ops=sales, kpi_targets=[target()]) == rows(
        ("2026-01", "West", DUPLICATE_GRAIN_CHECK, "BLOCKING", 1),
        ("2026-01", "West", "staging: profit exceeds revenue", "BLOCKING", 1),
        (None, "East", "raw: missing OrderDate", "WARNING", 2),
        (None, "East", "raw: duplicate rows", "WARNING", 1),
    )


def test_quality_gate_checks_each_delivery_independently(run):
    received_at = "2026-02-01"
    records = [
        record(1, received_at, 1),
        record(1, received_at, 1),
        record(2, received_at, 1, region="West "),
    ]
    records += [
        record(3, received_at, 2, revenue=30),
        record(4, received_at, 2, revenue=10),
    ]
    records += [record(5, received_at, 3, day=None)]
    assert run("quality_gate_by_delivery", sales_deliveries=records) == rows(
        (1, 2, 0, 1, 0, 0, 0, True),
        (2, 2, 0, 2, 0, 1, 1, False),
        (3, 1, 1, 0, 0, 0, 0, True),
    )


def test_blocking_row_is_logged_once_per_failed_check(run):
    records = [record(1, "2026-02-01", profit=101), record(2, "2026-02-01", region="")]
    assert run(
        "quality_blocking_rows", sales_ops=[make_sale()] * 2, sales_deliveries=records
    ) == rows(
        (DUPLICATE_GRAIN_CHECK, january_date(5), *WEST, 100, 20, 1, "POS", 2),
        (DUPLICATE_GRAIN_CHECK, january_date(5), *WEST, 100, 101, 1, "POS", 2),
        (
            "staging: profit exceeds revenue",
            january_date(5),
            *WEST,
            100,
            101,
            1,
            "POS",
            2,
        ),
    )


def test_tabs_are_not_trimmed_and_padded_rows_are_not_raw_duplicates(run):
    sales = [
        make_sale(),
        make_sale(region="West\u3000"),
        make_sale(region="West\t"),
        make_sale(profit=None),
    ]
    sales += [make_sale(orders=-1), make_sale(orders=-1), make_sale(None, by=None)]
    assert run("quality_trend_by_source", sales_ops=sales) == rows(
        ("2026-01", "POS", 6, 2, 1, 1, 1, 0.3333), (None, None, 1, 1, 0, 0, 0, 1)
    )


def test_target_matches_with_null_amount_but_not_with_padded_or_null_key(run):
    sales = [make_sale(region=name) for name in ("West", "East", None)]
    targets = [target(amount=None), target(region="East "), target(region=None)]
    assert run("check_missing_targets", sales_ops=sales, kpi_targets=targets) == rows(
        ("2026-01", "East", "Retail", 1, 100), ("2026-01", None, "Retail", 1, 100)
    )


def test_target_check_passes_only_valid_unique_targets_with_sales(run):
    targets = [
        target(),
        target(region="East"),
        target(region="East", amount=0),
        target("2026-13"),
    ]
    actual = run(
        "check_target_rows",
        sales_ops=[make_sale(), make_sale(region="East")],
        kpi_targets=targets,
    )
    assert actual == rows(
        ("2026-01", "East", "Retail", 2, False, True, True),
        ("2026-13", *WEST, 1, True, False, False),
    )


def test_gap_requires_at_least_seven_missing_days(run):
    sales = [make_sale(january_date(day), revenue=0) for day in (1, 8, 16)] + [
        make_sale(january_date(12), orders=-1)
    ]
    assert run("check_missing_days", sales_ops=sales) == rows(
        (*WEST, january_date(9), january_date(15), 7)
    )


def test_lateness_quantiles_are_not_interpolated(run):
    arrivals = [
        "2026-01-04",
        "2026-01-06T23:59:59",
        "2026-01-31T23:59:59",
        "2026-02-01",
    ]
    records = [
        record(record_id, received_at, revenue=-1)
        for record_id, received_at in enumerate(arrivals)
    ]
    actual = run("delivery_lateness", sales_deliveries=[*records, records[-1]])
    assert actual == rows(("POS", 4, 1, 27, 27, 1))


def test_friday_run_includes_delivery_at_cutoff_and_defers_later_ones_to_monday(run):
    records = [record(1, "2026-01-09T11:00", day="2026-01-08")]
    records += [record(2, "2026-01-09T11:00:00.000001", revenue=50)]
    assert run(
        "refresh_scheduled_runs", sales_ops=[make_sale()], sales_deliveries=records
    ) == rows(
        (january_date(9), 2, 0, 2, 200, 0, 0, 0, True, january_date(9)),
        (january_date(12), 3, 0, 3, 250, 0, 1, 0, False, january_date(9)),
    )
