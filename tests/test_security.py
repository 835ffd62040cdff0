import pyarrow.parquet as pq
import pytest

from tallygate.operators import security
from tallygate.operators.kpis import monthly_kpis
from tallygate.operators.measures import evaluate
from tallygate.operators.staging import stage
from tallygate.sources.secured_table import SecuredTable
from tests.support import to_multiset, get_executed_plan, make_dataframe, make_sale
from tests.worked_example import ACCESS, CHIEF, MANAGER, STRANGER, sources


@pytest.fixture(scope="module")
def kpis():
    raw, targets, _ = sources([make_sale(region=None), make_sale(department=None)])
    return monthly_kpis(stage(raw), targets)


def test_manager_sees_one_region_without_duplicates_in_report_order(kpis):
    rows = security.kpis_for_user(kpis, sources().access, MANAGER).collect()
    assert [row[:3] for row in rows] == [
        ("2026-01", "West", "Retail"),
        ("2026-01", "West", None),
        ("2026-02", "West", "Retail"),
    ]


def test_user_with_multiple_grants_sees_all_granted_regions(kpis):
    rows = security.kpis_for_user(kpis, sources().access, CHIEF).collect()
    assert {row.region for row in rows} == {"West", "East"}


# The users and the SQL injection payload are synthetic test data.
@pytest.mark.parametrize(
    "email", [STRANGER, CHIEF.upper(), f" {CHIEF}", "%", "' OR '1'='1", None]
)
def test_unauthorized_users_see_no_rows(kpis, email):
    access = make_dataframe(
        "user_region", [*ACCESS, (STRANGER, "*"), (STRANGER, None), (None, "West")]
    )
    assert security.kpis_for_user(kpis, access, email).isEmpty()


def test_measures_by_user_match_filtered_evaluation_for_each_user():
    raw, targets, access = sources()
    totals = security.compute_measures_by_user(stage(raw), targets, access).collect()
    assert {row.user_email: row.regions for row in totals} == {MANAGER: 1, CHIEF: 2}
    for email, _, *values in totals:
        visible = [
            security.filter_by_user_access(df, access, email)
            for df in (stage(raw), targets)
        ]
        assert list(evaluate(*visible).first()) == values


def test_secured_table_returns_authorized_rows_for_each_user(kpis, folder):
    access = sources().access
    table = SecuredTable(folder / "secured")
    table.replace(security.entitlements(kpis, access))
    for email in (MANAGER, CHIEF, STRANGER):
        stored = table.read_as(email).drop("user_email")
        assert to_multiset(stored) == to_multiset(
            security.kpis_for_user(kpis, access, email)
        )
    assert "PartitionFilters: [isnotnull(user_bucket" in get_executed_plan(
        table.read_as(MANAGER)
    )


def test_secured_table_files_are_sorted_by_user(folder, tmp_path):
    rows = [(f"{i % 300}@example.com", "West") for i in range(3_000)]
    SecuredTable(folder / "secured").replace(make_dataframe("user_region", rows))
    emails_per_file = [
        pq.read_table(path)["user_email"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert sum(map(len, emails_per_file)) == len(rows)
    assert all(emails == sorted(emails) for emails in emails_per_file)


def test_replacing_secured_table_removes_revoked_access(kpis, folder):
    table = SecuredTable(folder / "secured")
    table.replace(security.entitlements(kpis, sources().access))
    table.replace(
        security.entitlements(kpis, make_dataframe("user_region", [(CHIEF, "East")]))
    )
    assert table.read_as(MANAGER).isEmpty()
    assert table.read_all().count() == 1
    direct_read = folder.spark.read.parquet((folder / "secured").path)
    assert direct_read.select("user_email", "region").collect() == [(CHIEF, "East")]
    assert ["secured_history" in version.path for version in table.superseded()] == [
        True
    ]


def test_secured_table_does_not_overwrite_unrelated_directory(folder):
    with pytest.raises(FileExistsError):
        SecuredTable(folder).replace(make_dataframe("user_region", []))
