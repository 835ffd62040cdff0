"""Small tables of edge-case rows. All values are synthetic test data.

Values are sampled from short lists so that nulls, duplicates, ties and boundary values occur
together in nearly every combination.
"""

import random
from datetime import date, timedelta
from decimal import Decimal
from itertools import product

from tests.support import parse_utc_timestamp, money, make_sale, target

REGIONS = [
    "West",
    "West",
    "West",
    "East",
    "East",
    " West",
    "West\u3000",
    "west",
    "West\t",
    "Ünï",
]
DEPARTMENTS = [
    "Garden",
    "Garden",
    "Toys, Games",
    'Screens 27"',
    "\u00a0Garden",
    "  ",
    "",
    "茶器",
]
USERS = [
    "online.lead@corp.example",
    "finance.chief@corp.example",
    "FINANCE.CHIEF@corp.example",
    "o'neil%@corp.example",
    " online.lead@corp.example",
    "",
]
SOURCES = ["till", "till", "till", "till ", "", "NA"]
MONTHS = [
    "2024-01",
    "2024-02",
    "2024-11",
    "2024-12",
    "2025-01",
    "2025-02",
    "2025-05",
    "2025-06",
]
AMOUNTS = [
    "0",
    "0",
    "0.01",
    "100",
    "100",
    "100.01",
    "500",
    "2500",
    "999600",
    "1005000",
    "-10",
]
MAX_AMOUNT = "9999999999999999.99"
# Covers consecutive weekdays, a weekend, a month boundary and a gap of exactly 72 hours.
TIMESTAMPS = [
    "2024-12-31T23:59:59.999999",
    "2025-01-01T00:00:00",
    "2025-01-03T11:00:00",
    "2025-01-03T11:00:00.000001",
    "2025-01-06T11:00:00",
    "2025-01-06T11:00:00.000001",
    "2025-01-12T23:30:00",
    "2025-03-01T00:00:00",
]
# With a revenue of 100, these give miss streaks ended by a tie, a null target and a missing month.
MISS_STREAK_TARGETS = {
    **dict.fromkeys(["2023-11", "2023-12", "2024-01"], 101),
    "2024-02": 100,
    **dict.fromkeys(["2024-03", "2024-04"], 150),
    "2024-05": None,
    **dict.fromkeys(
        ["2024-06", "2024-07", "2024-09", "2024-10", "2024-11", "2024-12"], 200
    ),
}

# Deliberately corrupted CSV text, one entry per file.
SALES_HEADER = "OrderDate,Region,Department,Revenue,Profit,Orders,DataSource"
CSV_FILES = [
    ("sales", [SALES_HEADER, "2025-09-01,West,Garden,10.5,-2,3,till", "", ",,,,,,"]),
    (
        "sales",
        ["\ufeff" + SALES_HEADER, '2025-09-02," West ","27"" , ""x""","7","","0",""'],
    ),
    (
        "sales",
        [
            '"Remark",Orders,Profit,Revenue,Department,Region,OrderDate,DataSource,Remark,',
            '"' + 'a,""' * 5_000 + '",1,0,0,  ,East,2024-02-29,\\,,',
        ],
    ),
    ("sales", [SALES_HEADER]),
    ("sales", [SALES_HEADER, SALES_HEADER, "2025-09-03,West,Garden,1,1,1,till"]),
    ("sales", [SALES_HEADER + ",Region", "2025-09-03,West,Garden,1,1,1,till,West"]),
    ("sales", [SALES_HEADER.lower()]),
    ("sales", [SALES_HEADER + ',"open']),
    ("sales", ["", SALES_HEADER]),
    ("sales", [None, ""]),
    (
        "sales",
        [
            SALES_HEADER,
            " ",
            "2025-09-01,West,Garden,1,1,1,till,",
            '2025-09-01,We"st,Garden,1,1,1,till',
            '2025-09-01,"West"x,Garden,1,1,1',
            '2025-09-01, "West",Garden,1,1,1,till',
            '2025-09-01,West,Garden,1,1,1,"',
            *[
                f"{day},W,G,1,1,1,t"
                for day in ("2025-02-29", "2025-9-1", "2025", "0000-01-01")
            ],
            *[
                f"2025-09-01,W,G,{x},1,1,t"
                for x in ("1.", ".5", "1.234", "+1", "1e3", " 1", "١")
            ],
            f"2025-09-01,W,G,1,{'1' * 17},1,t",
            *[
                f"2025-09-01,W,G,1,1,{orders},t"
                for orders in ("1.0", "1234567890", "-")
            ],
        ],
    ),
    (
        "targets",
        ["RevenueTarget,Month,Region,Department", "21,2025-09,West,Garden", "-0,x,,"],
    ),
    (
        "targets",
        ["Month,Region,Department,RevenueTarget", f"2025-10,West,Garden,{MAX_AMOUNT}"],
    ),
    (
        "targets",
        ["Month,Region,Department,RevenueTarget", '2025-09,West,Garden,"1,000"'],
    ),
    (
        "access",
        [
            "Region,UserEmail",
            " West,A@corp.example ",
            "Region,UserEmail",
            ",",
            '"""",x',
        ],
    ),
    ("access", ["UserEmail,Region", "a@corp.example"]),
    ("other", ["anything"]),
]


def generate_edge_case_tables(
    seed: int, passes_gates: bool = False
) -> dict[str, list[tuple]]:
    """Generate rows for every raw table; ``passes_gates`` drops rows that would block a refresh."""
    rng = random.Random(seed)

    def pick(values: list, null_rate: float = 0.06):
        return None if rng.random() < null_rate else rng.choice(values)

    def pick_timestamp():
        return parse_utc_timestamp(rng.choice(TIMESTAMPS))

    def make_sales_row() -> tuple:
        month = pick(MONTHS)
        day = month and date.fromisoformat(f"{month}-01") + timedelta(
            rng.choice([0, 7, 15, 28])
        )
        profit = pick(["0", "-400", "-0.01", "12.35", "0.05", "1500", "-2000000"], 0.3)
        measures = (
            money(pick(AMOUNTS)),
            money(profit),
            pick([0, 0, 1, 2, 3, 7, 2**31 - 1, -1]),
        )
        return day, pick(REGIONS), pick(DEPARTMENTS), *measures, pick(SOURCES)

    def make_target_row() -> tuple:
        month = pick(
            [*MONTHS, *MONTHS, "2025/01", "2025-01-01", "2025-13", "2025-01\n"]
        )
        return (
            month,
            pick(REGIONS),
            pick(DEPARTMENTS),
            money(pick([*AMOUNTS, "9000000"], 0.15)),
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.choices(rows, k=len(rows) // 5)

    def add_padded_duplicates(rows: list[tuple]) -> list[tuple]:
        padded = [
            (day, region and f"{region} ", *rest) for day, region, *rest in rows[::9]
        ]
        return add_duplicates(rows + padded)

    sales, targets = [make_sales_row() for _ in range(500)], [
        make_target_row() for _ in range(400)
    ]
    sales.append(
        (
            date(2023, 6, 1),
            "Vast",
            "Garden",
            Decimal(MAX_AMOUNT),
            Decimal(f"-{MAX_AMOUNT}"),
            1,
            None,
        )
    )
    targets.append(("2023-06", "Vast", "Garden", Decimal("0.01")))
    for month, amount in MISS_STREAK_TARGETS.items():
        sales.append(make_sale(f"{month}-10", "Streaky", revenue=100))
        targets.append(target(month, "Streaky", amount=amount))
    if passes_gates:
        sales, targets = _drop_blocking_rows(sales), list(
            {t[:3]: t for t in targets}.values()
        )

    delivered = add_padded_duplicates(
        [make_sales_row() for _ in range(250)] + rng.sample(sales, 20)
    )
    delivered.append((date(2025, 9, 1), "West", "Garden", Decimal(5), None, 1, "till"))
    grants = [(pick(USERS), pick([*REGIONS, "*", "Gone"])) for _ in range(14)]
    requests = product(
        [*USERS, "visitor@corp.example", None], [None, *MONTHS[:2]], [None, *REGIONS]
    )
    return {
        "sales_ops": add_padded_duplicates(sales) + [(None,) * 7] * 2,
        "kpi_targets": targets,
        "user_region": add_duplicates(
            [*grants, (USERS[0], "West"), (None, "Vast"), (USERS[3], None)]
        ),
        "csv_lines": [
            (file_id, line_no, feed, text)
            for file_id, (feed, lines) in enumerate(CSV_FILES)
            for line_no, text in enumerate(lines, start=1)
            if text is not None
        ],
        "sales_deliveries": add_duplicates(
            [
                (i, rng.randrange(25), pick_timestamp(), *row)
                for i, row in enumerate(delivered)
            ]
        ),
        "target_revisions": [
            (i, pick_timestamp(), *make_target_row()) for i in range(400)
        ],
        "access_changes": [
            (i, pick_timestamp(), pick(USERS), pick(REGIONS), rng.random() < 0.5)
            for i in range(50)
        ],
        "kpi_requests": add_duplicates(
            [(i, pick_timestamp(), *request) for i, request in enumerate(requests)]
        ),
    }


def _drop_blocking_rows(sales: list[tuple]) -> list[tuple]:
    spaces = " \u00a0\u3000"
    by_day_key = {}
    for row in sales:
        day, region, department, revenue, profit = row[:5]
        if None not in (region, department) and (
            None in (revenue, profit) or profit <= revenue
        ):
            by_day_key[day, region.strip(spaces), department.strip(spaces)] = row
    return list(by_day_key.values())
