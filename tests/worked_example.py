"""Test dataset of eleven sales rows, small enough to compute every expected result by hand."""

from tallygate.sources.feeds import Sources
from tests.support import make_dataframe, make_sale, target

SALES = [
    make_sale(),
    make_sale(),
    make_sale(region=" West "),
    make_sale(day="2026-01-31", revenue="100.01", profit=-5),
    make_sale(day="2026-02-01", revenue=50, profit=None, orders=2),
    make_sale(
        region="East", department="Wealth", revenue=0, profit=0, orders=0, by="ERP"
    ),
    make_sale(day=None, region="East", revenue=-10, profit=1),
    make_sale(day="2026-01-06", region="East", revenue=-10, profit=1, orders=-1),
    make_sale(day="2026-01-07", region="East", revenue=None, profit=1, orders=-1),
    make_sale(day="2026-01-08", region="East", revenue=None, profit=1),
    make_sale(day="2026-01-09", region="East", revenue=10, profit=1, orders=None),
]
TARGETS = [
    target(),
    target("2026-03", amount=300),
    target("2026-01", "East", "Wealth", 0),
]

# These users are fictional test data.
MANAGER = "west@example.com"
CHIEF = "chief@example.com"
STRANGER = "stranger@example.com"
ACCESS = [(MANAGER, "West"), (MANAGER, "West"), (CHIEF, "West"), (CHIEF, "East")]


def sources(sales=(), targets=()) -> Sources:
    """Return the example source DataFrames with any extra sales and target rows appended."""
    return Sources(
        make_dataframe("sales_ops", [*SALES, *sales]),
        make_dataframe("kpi_targets", [*TARGETS, *targets]),
        make_dataframe("user_region", ACCESS),
    )
