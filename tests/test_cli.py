import csv
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallygate.cli import main
from tallygate.plans.catalog import jobs
from tallygate.sources.stored_table import VersionedTable

# These files and the user they reference are synthetic test data.
SALES_CSV = """OrderDate,Region,Department,Revenue,Profit,Orders,DataSource
2026-01-05,West,Retail,1200.5,300,4,POS
2026-01-05,East,Retail,800,100,2,POS
,East,Retail,5,1,1,POS
"""
TARGETS_CSV = "Month,Region,Department,RevenueTarget\n2026-01,West,Retail,1000.0\n"
ACCESS_CSV = "UserEmail,Region\nwest@example.com,West\n"


def write(directory: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(text)
    return str(directory)


def create_source_folder(tmp_path: Path, sales_csv: str) -> str:
    files = {
        "sales_ops.csv": sales_csv,
        "kpi_targets.csv": TARGETS_CSV,
        "user_region.csv": ACCESS_CSV,
    }
    return write(tmp_path / "source", files)


def test_refresh_and_export_for_user(tmp_path, caplog):
    output = str(tmp_path / "output")
    export = tmp_path / "export"
    assert main(["refresh", create_source_folder(tmp_path, SALES_CSV), output]) == 0
    for line in (
        "Published 2 KPI rows",
        "raw: missing OrderDate: 1",
        "2,000.50 staged",
    ):
        assert line in caplog.text

    assert main(["export", output, "west@example.com", str(export)]) == 0
    parts = [part.read_text().splitlines() for part in export.glob("*.csv")]
    [row] = [row for lines in parts for row in csv.DictReader(lines)]
    assert (row["Region"], row["RevenuePerOrder"], row["RevenueAttainment"]) == (
        "West",
        "300.13",
        "1.2005",
    )

    query = "SELECT region FROM stg_sales_ops"
    assert (
        main(["ask", output, "west@example.com", query, str(tmp_path / "answers")]) == 0
    )
    assert pq.read_table(tmp_path / "answers" / "v000001").to_pylist() == [
        {"region": "West"}
    ]


def test_verify_detects_modified_extract(tmp_path, capsys):
    output = tmp_path / "output"
    assert (
        main(["refresh", create_source_folder(tmp_path, SALES_CSV), str(output)]) == 0
    )
    assert main(["verify", str(output)]) == 0

    for part in output.glob("*/fact_kpi_monthly.csv/*.csv"):
        part.write_text(part.read_text().replace("800.00", "900.00"))
        part.with_name(f".{part.name}.crc").unlink()
    assert main(["verify", str(output)]) == 1
    assert re.findall(r"WRONG +kpi_extract: (.*):", capsys.readouterr().out) == [
        "altered",
        "revenue",
        "wrong Profit Margin",
        "wrong Revenue per Order",
    ]


def test_blocked_refresh_logs_cause_and_creates_no_output(tmp_path, caplog):
    source = create_source_folder(
        tmp_path, SALES_CSV + "2026-01-06,West,Retail,100,500,1,POS\n"
    )
    output = tmp_path / "output"
    assert main(["refresh", source, str(output)]) == 1
    assert (
        "Stopped: blocking checks failed: staging: profit exceeds revenue"
        in caplog.text
    )
    with pytest.raises(SystemExit, match="Nothing has been published"):
        main(["verify", str(output)])
    assert not output.exists()


def test_csv_drop_refresh_skips_malformed_files(tmp_path, caplog):
    files = {
        "sales/good.csv": SALES_CSV,
        "sales/cut_short.csv": SALES_CSV.replace("01-05", "02-05") + "2026-02-06,We",
        "targets/plan.csv": TARGETS_CSV,
        "access/grants.csv": ACCESS_CSV,
    }
    assert (
        main(
            [
                "refresh",
                "--drop",
                write(tmp_path / "drop", files),
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert "Published 2 KPI rows" in caplog.text
    assert "1 malformed files were refused" in caplog.text


@pytest.mark.parametrize("job", ["audit_row_counts", "stage_quarantine"])
def test_run_writes_job_result(folder, small_sample, job):
    assert main(["run", job, small_sample, folder.path]) == 0
    assert not VersionedTable(folder / job / "result").read().isEmpty()


def test_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == jobs().keys()
    assert all(description.endswith(".") for description in descriptions.values())
