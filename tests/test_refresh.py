import json
import re
import shutil
from datetime import date, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallygate.operators import quality
from tallygate.operators.staging import (
    VALIDATION_RULES,
    ValidationRule,
    quarantine,
    stage,
)
from tallygate.plans.refreshes import audit_publication, refresh_with_updates
from tallygate.refresh.full import REPORTS, refresh
from tallygate.refresh.gates import (
    PublicationGates,
    QualityGateError,
    ReconciliationError,
)
from tallygate.refresh.publication import LOG_FILE, Publication
from tallygate.sources.feeds import Sources
from tallygate.sources.tables import Tables
from tallygate.storage import SharedPath
from tests.support import to_multiset, column, make_dataframe, record, make_sale, target
from tests.worked_example import ACCESS, MANAGER, sources


def read_output_files(output: SharedPath) -> dict[Path, bytes]:
    return {
        path: path.read_bytes()
        for path in Path(output.path).rglob("*")
        if path.is_file()
    }


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory) -> SharedPath:
    """Publish six months of sales for 12 units with 10 null-date, 10 negative-revenue and 20 duplicate rows."""
    days = [date(2026, 1, 1) + timedelta(offset) for offset in range(181)]
    units = list(
        product(["West", "East", "North", "South"], ["Retail", "Trade", "Online"])
    )
    rows = [make_sale(day, *unit) for day in days for unit in units]
    rows[:10] = [make_sale(None, *row[1:3]) for row in rows[:10]]
    rows[10:20] = [make_sale(*row[:3], revenue=-1) for row in rows[10:20]]
    targets = [
        target(f"2026-0{month}", *unit, 3000) for month in range(1, 7) for unit in units
    ]

    output = SharedPath(spark, str(tmp_path_factory.mktemp("output")))
    sales = make_dataframe("sales_ops", rows + rows[20:40])
    refresh(
        Sources(
            sales,
            make_dataframe("kpi_targets", targets),
            make_dataframe("user_region", ACCESS),
        ),
        output,
    )
    return output


def test_log_records_counts_checks_and_reconciliation(output):
    text = (Publication.current(output).folder / LOG_FILE).read_text()
    log = json.loads(text, parse_float=Decimal)
    count_fields = [
        "raw_rows",
        "staged_rows",
        "rejected_rows",
        "duplicate_rows",
        "kpi_rows",
    ]
    assert [log[name] for name in count_fields] == [2192, 2152, 20, 20, 72]
    assert [check["failed_rows"] for check in log["quality_checks"]] == [
        10,
        10,
        20,
        0,
        0,
        0,
        0,
        0,
    ]
    assert list(log["reconciliation"].values()) == [215_200, 215_200, True]
    assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\+00:00", log["refreshed_at"])
    assert log["duration_s"] > 0 and log["duration_s"].as_tuple().exponent == -3


def test_log_is_written_last(output):
    latest_file = max(
        read_output_files(output), key=lambda path: path.stat().st_mtime_ns
    )
    assert LOG_FILE in latest_file.name


def test_extract_reports_and_quarantine_are_published_together(output):
    publication = Publication.current(output)
    assert to_multiset(publication.extract()) == to_multiset(
        publication.table("fact_kpi_monthly")
    )
    row_counts = {
        name: publication.table(name).count() for name in [*REPORTS, "quarantine"]
    }
    assert row_counts == {
        "kpi_extract": 72,
        "quality_panel": 8,
        "headline": 1,
        "monthly_vs_target": 6,
        "region_scorecard": 4,
        "dashboard": 11,
        "quarantine": 20,
    }
    assert (
        column(publication.table("quality_panel"), "tone")
        == ["warn"] * 3 + ["good"] * 5
    )
    assert column(publication.kpis_for_user(MANAGER), "region") == ["West"] * 18


def test_quality_gate_error_lists_all_blocking_failures_and_no_warnings(folder):
    invalid_sources = sources(
        [make_sale(profit=500), make_sale(region=None)], [target()]
    )
    with pytest.raises(QualityGateError) as exc_info:
        refresh(invalid_sources, folder / "output")
    for message in ("null keys (1)", "duplicate grain", "profit exceeds revenue (1)"):
        assert message in str(exc_info.value)
    assert "raw:" not in str(exc_info.value)
    assert exc_info.value.findings.reconciliation is None
    assert not (folder / "output").exists()


def test_failed_refresh_leaves_previous_publication_unchanged(output):
    before = read_output_files(output)
    with pytest.raises(QualityGateError):
        refresh(sources([make_sale(profit=500)]), output)
    with pytest.raises(
        ReconciliationError, match=r"250\.01 is staged, 450\.02 would be"
    ):
        refresh(sources(targets=[target()]), output)
    assert read_output_files(output) == before


def test_refresh_that_fails_before_writing_log_does_not_become_current(
    folder, monkeypatch
):
    def fail_write(*_):
        raise OSError("the machine went down")

    refresh(sources(), folder)
    updated_sources = sources([make_sale("2026-04-01")])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Publication, "write_log", fail_write)
        refresh(updated_sources, folder)
    assert Publication.current(folder).extract().count() == 3

    refresh(updated_sources, folder)
    current = Publication.current(folder)
    assert current.extract().count() == current.log().first().kpi_rows == 4
    assert current.table("monthly_vs_target").count() == 3


def test_rules_and_tolerance_are_configurable(folder):
    profit_rule = ValidationRule(
        "impossible profit", "profit IS NULL OR profit <= revenue"
    )
    gates = PublicationGates(
        rules=(*VALIDATION_RULES, profit_rule), tolerance=Decimal(201)
    )
    findings = refresh(sources([make_sale(profit=500)], [target()]), folder, gates)
    assert findings.reconciliation.passed
    assert profit_rule.reason in column(
        Publication.current(folder).table("quarantine"), "reason"
    )


def test_every_source_row_is_read_once(spark, folder):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_reads(region):
        read_count.add(1)
        return region

    inputs = sources()
    instrumented = (
        df.withColumn("region", count_reads.asNondeterministic()("region"))
        for df in inputs
    )
    refresh(Sources(*instrumented), folder)
    assert read_count.value == sum(df.count() for df in inputs)


def test_distinct_rows_reproduce_staged_and_quarantined_rows(
    spark, odd_data, monkeypatch
):
    monkeypatch.setattr(quality, "_BLOCK_COPIES", 2)
    raw = Tables(spark, odd_data).sales.union(
        make_dataframe("sales_ops", [make_sale(None, " West")] * 5)
    )
    distinct = quality.distinct_rows(raw)
    assert to_multiset(quality.stage_from_distinct(distinct)) == to_multiset(stage(raw))
    assert to_multiset(
        quality.quarantine_from_distinct(distinct, VALIDATION_RULES, 5_000_000)
    ) == to_multiset(quarantine(raw))


def test_reports_include_provenance(output):
    publication = Publication.current(output)
    assert publication.provenance("region_scorecard") == {
        "report": "region_scorecard",
        "dataset": "fact_kpi_monthly",
        "owner": "Business Analytics",
        "report_rows": 4,
        "first_month": "2026-01",
        "last_month": "2026-06",
        "refreshed_at": publication.log_record()["refreshed_at"],
        "staged_rows": 2152,
        "rejected_rows": 20,
        "reconciled": True,
    }
    assert publication.provenance("quality_panel")["owner"] == "Data Engineering"


def edit_a_value(part: Path) -> None:
    if part.suffix == ".csv":
        part.write_text(part.read_text().replace("2026-", "2025-", 1))
    else:
        table = pq.read_table(part)
        col_index = next(
            i for i, values in enumerate(table.columns) if values[0].is_valid
        )
        edited = pa.array(
            [None, *table[col_index].to_pylist()[1:]], table[col_index].type
        )
        pq.write_table(
            table.set_column(col_index, table.column_names[col_index], edited), part
        )
    part.with_name(f".{part.name}.crc").unlink()


@pytest.mark.parametrize(
    "damage",
    [
        edit_a_value,
        Path.unlink,
        lambda part: shutil.copy(part, part.with_name(f"again{part.suffix}")),
    ],
    ids=["edited", "lost", "doubled"],
)
@pytest.mark.parametrize("half", [0, 1])
def test_audit_flags_exactly_the_corrupted_datasets(
    spark, output, tmp_path, damage, half
):
    version_dir = shutil.copytree(output.path, tmp_path / "publications") / "v000001"
    dataset_dirs = sorted(path for path in version_dir.iterdir() if path.is_dir())
    assert len(dataset_dirs) == 11
    for dataset_dir in dataset_dirs[half::2]:
        damage(max(dataset_dir.glob("part-*"), key=lambda part: part.stat().st_size))
    audit = audit_publication(spark, "no tables are read", str(tmp_path))
    expected = {
        path.name.replace("fact_kpi_monthly.csv", "kpi_extract")
        for path in dataset_dirs[half::2]
    }
    assert set(column(audit.filter("NOT passed"), "dataset")) == expected


def test_refresh_with_updates_reflects_source_changes(spark, folder, write_tables):
    def run_refresh(sales: list, amount: int, grants: list) -> list[tuple]:
        correction = record(1, "2026-02-01", revenue=70)
        tables = {
            "sales_ops": sales,
            "kpi_targets": [target(amount=amount)],
            "user_region": grants,
        }
        data_dir = write_tables({**tables, "sales_deliveries": [correction]})
        kpis = refresh_with_updates(spark, data_dir, folder.path)
        return kpis.select("month", "revenue", "revenue_target").collect()

    assert run_refresh([make_sale(), make_sale("2026-01-06")], 200, ACCESS) == [
        ("2026-01", 170, 200)
    ]
    assert run_refresh([make_sale()], 300, []) == [("2026-01", 70, 300)]
    assert Publication.current(folder / "publications").kpis_for_user(MANAGER).isEmpty()
