"""Tests for CSV reading and writing. All data, including the corrupted lines, is synthetic."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tallygate.sources.csv_drop import find_line_errors, load_feeds, read_lines
from tallygate.sources.csv_files import read_csv, write_csv
from tallygate.sources.feeds import ACCESS, SALES, TARGETS
from tallygate.sources.stored_table import VersionedTable
from tests.support import (
    to_multiset,
    get_executed_plan,
    make_dataframe,
    make_sale,
    target,
)

HEADER = "Month,Region,Department,RevenueTarget"
SPARK_ERRORS = (PySparkException, Py4JJavaError)


def write_csv_files(directory: Path, **texts: str) -> None:
    directory.mkdir(exist_ok=True)
    for name, text in texts.items():
        (directory / f"{name}.csv").write_bytes(text.encode())


def make_csv_lines_df(feed: str, *files: list[str]):
    rows = [
        (file_id, line_no, feed, text)
        for file_id, lines in enumerate(files)
        for line_no, text in enumerate(lines, start=1)
    ]
    return make_dataframe("csv_lines", rows)


def test_csv_round_trip_preserves_values(folder):
    texts = [
        "",
        " ",
        None,
        "NA",
        "null",
        '"',
        '""',
        'a,"b"',
        "\\",
        'x\\"',
        "#x",
        "\ta\t",
        "茶😀",
    ]
    texts += ["a\nb", "a\r\nb", "a\rb", "\n", "a\0b", "\ufeffa", "x" * 100_000]
    rows = [make_sale(region=text, department=text, by=text) for text in texts]
    rows += [
        (None,) * 7,
        make_sale("0001-01-01", revenue="-9999999999999999.99", orders=-(2**31)),
    ]
    write_csv(make_dataframe("sales_ops", rows), folder / "sales", SALES)
    assert to_multiset(read_csv(folder / "sales", SALES)) == to_multiset(
        make_dataframe("sales_ops", rows)
    )


def test_resolves_columns_by_name_in_any_order(folder, tmp_path):
    text = "\ufeffRevenueTarget,Note,Department,Region,Month\r\n200.0,x,Retail,West,2026-01\r\n"
    write_csv_files(tmp_path, plan=text)
    assert read_csv(folder / "plan.csv", TARGETS).collect() == [target()]


@pytest.mark.parametrize("split_bytes", [170, 2**20])
def test_rows_are_independent_of_file_layout_and_split_size(
    folder, tmp_path, settings, split_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    regions = ["West", "We\nst", "a\r\n\n\nb", '"\n"', f"x\n{HEADER}\n", "long\n" * 80]
    regions.append("West\n2026-01,East,Retail,999.00\n")
    rows = [target(region=regions[n % len(regions)], amount=n) for n in range(21)]
    records = [
        f"""{m},"{r.replace('"', '""')}",{d},{amount}\r\n""" for m, r, d, amount in rows
    ]
    write_csv_files(tmp_path / "one", all="".join([f"{HEADER}\r\n", *records]))
    parts = {f"part{n}": "".join([f"{HEADER}\n", *records[n::7]]) for n in range(7)}
    write_csv_files(tmp_path / "many", **parts)
    for layout in ("one", "many"):
        assert to_multiset(read_csv(folder / layout, TARGETS)) == dict.fromkeys(rows, 1)


def test_single_file_is_parsed_in_parallel_without_shuffle(folder, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    write_csv_files(
        tmp_path, plan=HEADER + "".join(f"\n2026-01,West,{n},1" for n in range(1_000))
    )
    df = read_csv(folder, TARGETS)
    assert len(to_multiset(df.selectExpr("spark_partition_id()"))) > 5
    assert list(to_multiset(df).values()) == [
        1
    ] * 1_000 and "Exchange" not in get_executed_plan(df)


def test_row_matching_header_is_read_as_data(folder, tmp_path):
    write_csv_files(
        tmp_path, grants="\nUserEmail,Region\n\nUserEmail,Region\n", nothing=""
    )
    assert read_csv(folder, ACCESS).collect() == [("UserEmail", "Region")]


def test_error_names_missing_column(folder, tmp_path):
    write_csv_files(tmp_path, plan="Month,Area,Department,RevenueTarget\n")
    with pytest.raises(ValueError, match="lacks the columns Region"):
        read_csv(folder, TARGETS)


@pytest.mark.parametrize(
    "files",
    [
        {"a": f"{HEADER}\n2026-01,West,Retail,lots\n"},
        {"a": f"{HEADER}\n2026-01,West,Retail\n"},
        {"a": f"{HEADER},Note\n2026-01,West,Aisle 1,2,5,x\n"},
        {
            "a": f"{HEADER}\n",
            "b": "Month,Department,Region,RevenueTarget\n2026-01,x,y,1\n",
        },
        {"a": f'{HEADER}\n2026-01,"West,Retail,1\n'},
        {"a": f'{HEADER}\n2026-01,West,27" screens,1\n2026-01,East,32" screens,1\n'},
    ],
)
def test_curated_source_raises_on_malformed_input(folder, tmp_path, settings, files):
    settings({"spark.sql.ansi.enabled": "false"})
    write_csv_files(tmp_path, **files)
    with pytest.raises(
        (ValueError, *SPARK_ERRORS), match="malformed|one header|never closed"
    ):
        read_csv(folder, TARGETS).collect()


def test_csv_drop_reports_first_error_per_line():
    lines_df = make_csv_lines_df(
        "targets",
        [HEADER, "m,r,d,1", 'm,"r,d', "m,r,x", "", "m,r,d,1.234", HEADER],
        ["Month,Region,Region,Department,RevenueTarget", "m,r,r,d,x"],
    )
    assert sorted(find_line_errors(lines_df).collect()) == [
        ("targets", 0, 3, "bad quoting"),
        ("targets", 0, 4, "field count"),
        ("targets", 0, 6, "bad value"),
        ("targets", 0, 7, "bad value"),
        ("targets", 1, 1, "bad header"),
    ]


def test_csv_drop_rejects_whole_files_and_records_rejections(folder):
    lines_df = make_csv_lines_df(
        "access",
        ["UserEmail,Region", "a, West", '"b ""B""",""'],
        ["Region,Note,UserEmail", "East,,c"],
        ["UserEmail,Region", "d,West", "e", "f"],
    )
    [access_df] = load_feeds(lines_df, [ACCESS], folder)
    assert sorted(access_df.collect()) == [
        (0, 2, "a", " West"),
        (0, 3, 'b "B"', None),
        (1, 2, "c", "East"),
    ]
    assert VersionedTable(folder).read().collect() == [
        ("access", 2, 2, 3, "field count")
    ]


def test_line_numbers_continue_across_file_splits(folder, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    numbers = "\n".join(str(number) for number in range(1, 1_001))
    write_csv_files(tmp_path / "access", long=numbers, short="1\r\n2\r\n")
    lines = read_lines(folder, [ACCESS]).collect()
    assert len(lines) == 1_002
    assert all(line.line_text == str(line.line_no) for line in lines)


def test_rejects_zero_byte_file(folder, tmp_path):
    write_csv_files(
        tmp_path / "access", **{"a file": "UserEmail,Region\na,West", "empty": ""}
    )
    [access_df] = load_feeds(read_lines(folder, [ACCESS]), [ACCESS], folder / "refused")
    [rejection] = VersionedTable(folder / "refused").read().collect()
    assert (
        rejection.file_id.endswith("empty.csv")
        and rejection.first_problem == "bad header"
    )
    assert access_df.count() == 1
