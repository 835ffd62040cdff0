"""Tests for the KPI catalog, definition changes, issue log, recovery and certified self-service."""

import json
import random
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallygate.operators import governance
from tallygate.operators.issues import issue_log, issues_by_owner
from tallygate.operators.kpis import attach_targets, cell_totals, compute_cell_kpis
from tallygate.operators.measures import MARGIN, MEASURES, REVENUE
from tallygate.operators.staging import stage
from tallygate.plans.governance import REVENUE_WITH_ORDERS, self_service_certified
from tallygate.plans.refreshes import refresh_recovery
from tallygate.plans.shared_sql import SALES, select_valid_rows
from tallygate.plans.support import cast_output_types
from tallygate.refresh.certified import CertifiedData
from tallygate.refresh.publication import Publication
from tallygate.refresh.recovery import validate_deliveries_in_order
from tallygate.sources.stored_table import VersionedTable
from tallygate.sources.tables import Tables
from tests import worked_example
from tests.support import (
    to_multiset,
    make_dataframe,
    record,
    run_sql,
    make_sale,
    target,
)
from tests.worked_example import CHIEF, MANAGER, STRANGER

NULL_KEYS = "staging: null keys"
TOO_MUCH_PROFIT = "staging: profit exceeds revenue"
DUPLICATE_GRAIN_CHECK = "staging: duplicate grain (Date+Region+Department)"


@pytest.mark.parametrize(
    "lack",
    [
        {"definition": " "},
        {"owner": ""},
        {"source": None},
        {"refresh_expectation": ""},
        {"validation": None},
    ],
)
def test_catalog_rejects_kpi_with_missing_metadata(lack):
    with pytest.raises(governance.CatalogError, match="Revenue lacks its"):
        governance.build_catalog_entries([replace(REVENUE, **lack), *MEASURES[1:]])


def test_margin_validation_allows_one_basis_point_tolerance():
    reported_margins = {"A": "0.2001", "B": "0.1999", "C": "0.2002", "D": None}
    staged_df = stage(
        make_dataframe(
            "sales_ops", [make_sale(region=region) for region in reported_margins]
        )
    )
    cells_df = attach_targets(cell_totals(staged_df), make_dataframe("kpi_targets", []))
    margins_df = make_dataframe(
        "region string, stated string", reported_margins.items()
    )
    candidate_df = compute_cell_kpis(cells_df).join(margins_df, "region")
    candidate_df = candidate_df.withColumn(
        MARGIN.name, F.col("stated").cast("decimal(9,4)")
    )
    failed_df = governance.validate_kpis(candidate_df, cells_df).filter("NOT passed")
    assert failed_df.collect() == [("Profit Margin", 4, 2, False)]


def test_definition_change_propagates_to_dependent_kpis():
    sales = [
        make_sale(),
        make_sale("2026-01-06", orders=0),
        make_sale(region="East", profit=None, orders=0),
    ]
    staged_df = stage(make_dataframe("sales_ops", sales))
    targets_df = make_dataframe("kpi_targets", [target()])
    impact_df = cast_output_types(
        governance.compute_proposal_impact(staged_df, targets_df, REVENUE_WITH_ORDERS)
    )
    assert sorted(impact_df.drop("month", "department", "owner").collect()) == [
        ("East", "Revenue", 100, 0),
        ("West", "Profit Margin", 0.2, 0.4),
        ("West", "Revenue", 200, 100),
        ("West", "Revenue Attainment", 1, 0.5),
        ("West", "Revenue per Order", 200, 100),
    ]
    assert [tuple(entry.values()) for entry in REVENUE_WITH_ORDERS.change_log()] == [
        ("Revenue", "Finance", "redefined"),
        ("Profit Margin", "Finance", "follows Revenue"),
        ("Revenue per Order", "Business Analytics", "follows Revenue"),
        ("Revenue Attainment", "Business Analytics", "follows Revenue"),
    ]
    assert governance.compute_proposal_impact(
        staged_df, targets_df, governance.KpiProposal(REVENUE)
    ).isEmpty()


def test_issue_is_resolved_by_first_strictly_later_valid_record():
    records = [
        record(1, "2026-01-07", region="West ", orders=-1),
        record(2, "2026-01-07"),
        record(3, "2026-01-08", profit=101),
        record(5, "2026-01-09"),
        record(4, "2026-01-09"),
        record(6, "2026-01-09", revenue=None),
    ]
    sales_df = make_dataframe(
        "sales_ops", [make_sale(revenue=-1, orders=-1), make_sale(region=None)] * 2
    )
    issues_df = issue_log(sales_df, make_dataframe("sales_deliveries", records * 2))
    assert to_multiset(
        issues_df.select("record_id", "region", "problem", "resolved_by")
    ) == {
        (None, "West", "negative Revenue", 2): 1,
        (None, None, "null keys", None): 1,
        (1, "West ", "negative Orders", 4): 1,
        (3, "West", "profit exceeds revenue", 4): 1,
        (6, "West", "unclassified", None): 1,
    }
    assert sorted(issues_by_owner(issues_df).collect()) == [
        ("Data Engineering", 2, 0),
        ("Finance", 0, 2),
        ("Sales Ops", 0, 1),
    ]


def compute_expected_verdicts(data_dir: str) -> list[tuple]:
    feed_rows = set(
        to_multiset(
            run_sql(f"SELECT {SALES} FROM {select_valid_rows('sales_ops')}", data_dir)
        )
    )
    staged = to_multiset(
        run_sql(
            f"SELECT delivery_id, {SALES} FROM {select_valid_rows('sales_deliveries')}",
            data_dir,
        )
    )
    arrival_order_sql = "SELECT delivery_id FROM sales_deliveries GROUP BY 1 ORDER BY min(received_at), 1"
    verdicts = []
    for delivery_id in run_sql(arrival_order_sql, data_dir)[0].to_pylist():
        rows = {row[1:] for row in staged if row[0] == delivery_id}
        violations = {
            NULL_KEYS: any(None in row[:3] for row in rows),
            DUPLICATE_GRAIN_CHECK: any(
                a[:3] == b[:3] and a != b for a in rows for b in feed_rows | rows
            ),
            TOO_MUCH_PROFIT: any((row[4] or 0) > row[3] for row in rows),
        }
        failed_check = next(
            (check for check, violated in violations.items() if violated), None
        )
        new_rows = set() if failed_check else rows - feed_rows
        verdicts.append(
            (
                delivery_id,
                bool(failed_check),
                failed_check,
                len(new_rows),
                sum(row[3] for row in new_rows),
            )
        )
        feed_rows |= new_rows
    return sorted(verdicts)


@pytest.fixture(scope="module")
def quarrelling_data(write_tables) -> str:
    """Write small deliveries whose key conflicts chain from one delivery to another."""
    rng = random.Random(0)
    records = [
        record(
            record_id,
            f"2026-02-0{rng.randint(1, 9)}",
            delivery_id=record_id // 2,
            day=f"2026-01-{rng.randint(10, 31)}",
            region=rng.choice(["West", "East", "North"]),
            profit=rng.choices([20, None, 101], [10, 10, 1])[0],
        )
        for record_id in range(240)
    ]
    return write_tables(
        {"sales_ops": [make_sale("2026-01-10")], "sales_deliveries": records}
    )


@pytest.mark.parametrize("data", ["quarrelling_data", "odd_data"])
def test_delivery_validation_matches_sequential_processing(spark, request, data):
    tables = Tables(spark, request.getfixturevalue(data))
    verdicts = validate_deliveries_in_order(tables.sales, tables.deliveries).collect()
    assert sorted(verdicts) == compute_expected_verdicts(tables.data_dir)


def test_recovery_publishes_feed_and_retains_withdrawn_records(
    spark, folder, write_tables
):
    records = [
        record(1, "2026-02-01", 1, day="2026-01-06"),
        record(2, "2026-02-02", 2, day="2026-01-06", revenue=50),
        record(3, "2026-02-02", 2, day="2026-01-07", revenue=50),
        record(4, "2026-02-03", 3, day="2026-01-07", revenue=30),
        record(5, "2026-02-03", 3),
    ]
    data_dir = write_tables({"sales_ops": [make_sale()], "sales_deliveries": records})
    assert sorted(refresh_recovery(spark, data_dir, folder.path).collect()) == [
        (1, False, None, 1, 100),
        (2, True, DUPLICATE_GRAIN_CHECK, 0, 0),
        (3, False, None, 1, 30),
    ]
    assert Publication.current(folder / "publications").extract().first().revenue == 230
    withdrawn_df = VersionedTable(folder / "withdrawn_records").read()
    reasons = to_multiset(withdrawn_df.select("record_id", "failed_check"))
    assert reasons == {(2, DUPLICATE_GRAIN_CHECK): 1, (3, DUPLICATE_GRAIN_CHECK): 1}


@pytest.mark.parametrize(
    ("day", "run", "revenue"), [("01-05", 1, 50), ("02-02", 2, 110)]
)
def test_self_service_reads_latest_certified_run(
    spark, folder, write_tables, day, run, revenue
):
    tables = {
        "sales_ops": worked_example.SALES,
        "kpi_targets": worked_example.TARGETS,
        "user_region": worked_example.ACCESS,
        "sales_deliveries": [record(1, "2026-02-03", day=f"2026-{day}", revenue=60)],
    }
    result_df = self_service_certified(
        spark, write_tables(tables), folder.path, [MANAGER, STRANGER]
    )
    columns = [
        "user_email",
        "month",
        "certified_run",
        "staged_rows",
        "revenue",
        "revenue_target",
    ]
    assert sorted(result_df.select(columns).collect()) == [
        (MANAGER, "2026-01", run, 2, 200.01, 200),
        (MANAGER, "2026-02", run, run, revenue, None),
        (MANAGER, "2026-03", run, 0, None, 300),
    ]
    provenance = json.loads(
        next(Path(folder.path).glob("exports/*west*/*/_prov*")).read_text()
    )
    assert (
        provenance["owner"] == "Business Analytics"
        and "stg_sales_ops" in provenance["datasets"]
    )

    chief_data = CertifiedData.current(folder / "publications", CHIEF)
    assert chief_data.sql("SELECT count(*) FROM stg_rejected").first()[0] == 3
    margin_df = chief_data.evaluate(wanted=[MARGIN], filters={"month": ["2026-01"]})
    assert margin_df.first()[0] == Decimal("0.0750")
    assert all(folder.path in file for file in margin_df.inputFiles())
