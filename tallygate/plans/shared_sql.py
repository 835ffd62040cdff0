"""Shared SQL fragments for the DuckDB reference queries that define each job's expected output.

The queries read the raw tables by name. They implement each rule as literally as possible,
ignoring scalability, so they share no optimizations with the Spark code they validate.
"""

SALES = "order_date, region, department, revenue, profit, order_count, data_source"
SALES_OUTPUT_COLUMNS = """order_date, region, department, revenue::DOUBLE AS revenue,
    profit::DOUBLE AS profit, order_count::BIGINT AS order_count, data_source"""
CELL = "month, region, department"
DAY_KEY = "order_date, region, department"

IS_VALID = "(order_date IS NOT NULL AND revenue >= 0 AND order_count >= 0)"
IS_REJECTED = "(order_date IS NULL OR revenue < 0 OR order_count < 0)"
SALES_WITH_DELIVERIES = (
    f"(FROM sales_ops UNION ALL SELECT {SALES} FROM sales_deliveries)"
)
TARGETS_WITH_REVISIONS = (
    f"(FROM kpi_targets UNION ALL SELECT {CELL}, revenue_target FROM target_revisions)"
)


def trim_spaces(text: str) -> str:
    return rf"regexp_replace({text}, '^\p{{Zs}}+|\p{{Zs}}+$', '', 'g')"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def null_safe_equals(left: str, right: str, columns: str) -> str:
    """Build a null-safe join condition on the given columns."""
    names = columns.split(", ")
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in names
    )


def cast_to_doubles(columns: str) -> str:
    return ", ".join(f"{name}::DOUBLE AS {name}" for name in columns.split(", "))


def cents(amount: str) -> str:
    return f"(({amount})::DECIMAL(35, 2) * 100)::HUGEINT"


def scaled_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Return integer-only SQL for a ratio times ``10**scale``, rounded half away from zero."""
    dividend = cents(numerator)
    divisor = f"nullif({cents(denominator)}, 0)"
    magnitude = (
        f"(2 * {10**scale} * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))"
    )
    return f"(sign({dividend}) * sign({divisor}) * ({magnitude}))"


def ratio(numerator: str, denominator: str, scale: int) -> str:
    return f"({scaled_ratio(numerator, denominator, scale)}::DOUBLE / {10**scale})"


def select_valid_rows(feed: str) -> str:
    """Build a subquery of a feed's valid rows: all columns, with trimmed keys, plus ``month``."""
    return f"""(
        SELECT * REPLACE ({trim_spaces("region")} AS region, {trim_spaces("department")} AS department),
               strftime(order_date, '%Y-%m') AS month
        FROM {feed} WHERE {IS_VALID})"""


def staged(feed: str = "sales_ops") -> str:
    """Build the ``staged`` CTE of valid, deduplicated sales rows."""
    return f"staged AS (SELECT DISTINCT {SALES}, month FROM {select_valid_rows(feed)})"


def kpis(sales: str = "staged", targets: str = "kpi_targets") -> str:
    """Build the ``kpis`` CTE of aggregates used to compute the measures."""
    return f"""kpis AS (
        SELECT {CELL}, {SUMS}, max(revenue_target) AS revenue_target
        FROM {sales} LEFT JOIN {targets} USING ({CELL}) GROUP BY ALL)"""


def checks(feed: str = "sales_ops", targets: str = "kpi_targets") -> str:
    """Build the ``checks`` CTE of data quality results. Requires the ``staged`` CTE."""
    return f"""checks AS (
        SELECT *, failed_rows = 0 AS passed FROM (
            SELECT 1 AS ordinal, 'raw: missing OrderDate' AS check_name, 'WARNING' AS severity,
                   count(*) - count(order_date) AS failed_rows FROM {feed}
            UNION ALL SELECT 2, 'raw: negative Revenue', 'WARNING',
                   count(*) FILTER (revenue < 0) FROM {feed}
            UNION ALL SELECT 3, 'raw: duplicate rows', 'WARNING',
                   count(*) - count(DISTINCT row({SALES})) FROM {feed}
            UNION ALL SELECT 4, 'staging: null keys', 'BLOCKING',
                   count(*) - count(month || region || department) FROM staged
            UNION ALL SELECT 5, 'staging: negative Revenue', 'BLOCKING',
                   count(*) FILTER (revenue < 0) FROM staged
            UNION ALL SELECT 6, 'staging: duplicate grain (Date+Region+Department)', 'BLOCKING',
                   count(*) FILTER (nth = 2)
                   FROM (SELECT row_number() OVER (PARTITION BY {DAY_KEY}) AS nth FROM staged)
            UNION ALL SELECT 7, 'staging: profit exceeds revenue', 'BLOCKING',
                   count(*) FILTER (profit > revenue) FROM staged
            UNION ALL SELECT 8, 'targets: region-month without a target', 'WARNING',
                   count(DISTINCT row({CELL})) FROM staged s
                   WHERE NOT EXISTS (
                       FROM {targets} t WHERE t.month = s.month
                       AND t.region = s.region AND t.department = s.department)))"""


SUMS = "sum(revenue) AS revenue, sum(profit) AS profit, sum(order_count) AS order_count"
BASE_MEASURES = (
    f"{cast_to_doubles('revenue, profit')}, order_count::BIGINT AS order_count"
)
MARGIN = f"{ratio('profit', 'revenue', 4)} AS profit_margin"
REVENUE_PER_ORDER = f"{ratio('revenue', 'order_count', 2)} AS revenue_per_order"
ATTAINMENT = f"{ratio('revenue', 'revenue_target', 4)} AS revenue_attainment"
MEASURES = f"{BASE_MEASURES}, {MARGIN}, {REVENUE_PER_ORDER}, {cast_to_doubles('revenue_target')}, {ATTAINMENT}"

STAGED = staged()
CELLS = f"""{STAGED},
    cells AS (SELECT {CELL}, {SUMS}, count(*) AS staged_rows FROM staged GROUP BY ALL)"""
KPIS = f"{STAGED}, {kpis()}"
PLAN = f"""planned AS (
    SELECT {CELL}, max(revenue_target) AS revenue_target FROM kpi_targets
    WHERE month || region || department IS NOT NULL GROUP BY ALL)"""
GRANTS = "grants AS (SELECT DISTINCT * FROM user_region WHERE user_email || region IS NOT NULL)"
LATEST_DELIVERIES = f"""winners AS (
    SELECT {SALES}, month, record_id FROM {select_valid_rows("sales_deliveries")}
    WHERE region || department IS NOT NULL AND (profit > revenue) IS NOT TRUE
    QUALIFY row_number() OVER (
        PARTITION BY {DAY_KEY} ORDER BY received_at DESC, record_id DESC) = 1)"""
MERGED = f"""{STAGED}, {LATEST_DELIVERIES}, merged AS (
    SELECT *, 'kept' AS status FROM staged ANTI JOIN winners USING ({DAY_KEY})
    UNION ALL BY NAME
    SELECT *, 'updated' AS status FROM winners SEMI JOIN staged USING ({DAY_KEY})
    UNION ALL BY NAME
    SELECT *, 'inserted' AS status FROM winners ANTI JOIN staged USING ({DAY_KEY}))"""
