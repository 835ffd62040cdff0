"""DuckDB reference queries for the governance jobs."""

from tallygate.operators.measures import WITHIN_TOLERANCE, WEEKDAY_SCHEDULE, EXACT_MATCH
from tallygate.plans.access import CALLERS
from tallygate.plans.refreshes_sql import gated_refresh
from tallygate.plans.shared_sql import (
    CELL,
    CELLS,
    GRANTS,
    IS_REJECTED,
    MEASURES,
    SALES_OUTPUT_COLUMNS,
    SALES_WITH_DELIVERIES,
    STAGED,
    SUMS,
    TARGETS_WITH_REVISIONS,
    cents,
    kpis,
    null_safe_equals,
    scaled_ratio,
    staged,
    trim_spaces,
    select_valid_rows,
)

# Each catalog KPI with its owner, numerator (top), denominator (bottom) and decimal places.
_KPI_DEFINITIONS = """(VALUES
    ('Revenue', 'Finance', 'revenue', NULL, 2),
    ('Profit', 'Finance', 'profit', NULL, 2),
    ('Profit Margin', 'Finance', 'profit', 'revenue', 4),
    ('Orders', 'Sales Ops', 'order_count', NULL, 2),
    ('Revenue per Order', 'Business Analytics', 'revenue', 'order_count', 2),
    ('Revenue Attainment', 'Business Analytics', 'revenue', 'revenue_target', 4)
) AS catalog(kpi, owner, top, bottom, places)"""


def _part(table: str, operand_column: str) -> str:
    sum_columns = ("revenue", "profit", "order_count", "revenue_target")
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {table}.{name}" for name in sum_columns
    )
    return f"CASE {operand_column} {when_clauses} ELSE 1 END"


def _value(table: str) -> str:
    """Build the SQL expression for an aggregated row's KPI value, scaled by ``10 ** places``."""
    ratio_2dp, ratio_4dp = (
        scaled_ratio(_part(table, "top"), _part(table, "bottom"), n) for n in (2, 4)
    )
    return f"if(places = 2, {ratio_2dp}, {ratio_4dp})"


KPI_CATALOG_VALIDATION = f"""
WITH {CELLS}, targets AS {TARGETS_WITH_REVISIONS}, {kpis("staged", "targets")},
truth AS (SELECT c.*, revenue_target FROM cells c JOIN kpis k ON {null_safe_equals("c", "k", CELL)}),
judged AS (
    SELECT kpi, {_value("k")} IS NOT DISTINCT FROM {_value("t")} OR places = 4 AND
           (abs({_value("k")} * {cents(_part("t", "bottom"))} - 10000 * {cents(_part("t", "top"))})
            <= abs({cents(_part("t", "bottom"))})) IS TRUE AS agrees
    FROM kpis k JOIN truth t ON {null_safe_equals("k", "t", CELL)}, {_KPI_DEFINITIONS}),
wording(kpi, definition, lineage) AS (VALUES
    ('Revenue', 'Sum of recognized sales revenue', 'sales_ops.revenue'),
    ('Profit', 'Revenue minus recognized cost', 'sales_ops.profit'),
    ('Profit Margin', 'Profit divided by Revenue', 'sales_ops.profit,sales_ops.revenue'),
    ('Orders', 'Sum of valid orders', 'sales_ops.order_count'),
    ('Revenue per Order', 'Revenue divided by Orders', 'sales_ops.order_count,sales_ops.revenue'),
    ('Revenue Attainment', 'Actual revenue / target revenue',
     'kpi_targets.revenue_target,sales_ops.revenue'))
SELECT kpi, definition, owner,
       if(owner = 'Business Analytics', 'Month', 'Date') || '/Region/Department' AS grain, lineage,
       '{WEEKDAY_SCHEDULE}' AS refresh_expectation,
       if(places = 4, '{WITHIN_TOLERANCE.rule}', '{EXACT_MATCH.rule}') AS validation_rule,
       count(agrees) AS checked_rows, count(*) FILTER (NOT agrees) AS failed_rows,
       count(*) FILTER (NOT agrees) = 0 AS passed
FROM {_KPI_DEFINITIONS} JOIN wording USING (kpi) LEFT JOIN judged USING (kpi)
GROUP BY kpi, definition, owner, lineage, places
"""

KPI_DEFINITION_CHANGE = f"""
WITH {STAGED},
changed AS (SELECT * REPLACE (if(order_count > 0, revenue, 0) AS revenue) FROM staged),
approved AS (WITH {kpis("staged")} FROM kpis), proposed AS (WITH {kpis("changed")} FROM kpis)
SELECT a.month, a.region, a.department, kpi, owner,
       ({_value("a")} || 'e-' || places)::DOUBLE AS approved_value,
       ({_value("p")} || 'e-' || places)::DOUBLE AS proposed_value
FROM approved a JOIN proposed p ON {null_safe_equals("a", "p", CELL)}, {_KPI_DEFINITIONS}
WHERE {_value("a")} IS DISTINCT FROM {_value("p")}
"""

QUALITY_ISSUE_LIFECYCLE = f"""
WITH issues AS (
    SELECT row_number() OVER () AS issue, record_id, received_at AS opened_at, {SALES_OUTPUT_COLUMNS},
           CASE WHEN order_date IS NULL THEN 'missing OrderDate'
                WHEN revenue < 0 THEN 'negative Revenue'
                WHEN order_count < 0 THEN 'negative Orders'
                WHEN revenue IS NULL OR order_count IS NULL THEN 'unclassified'
                WHEN region || department IS NULL THEN 'null keys'
                WHEN profit > revenue THEN 'profit exceeds revenue' END AS problem
    FROM (FROM sales_ops UNION BY NAME FROM sales_deliveries)),
usable AS (FROM {select_valid_rows("sales_deliveries")} WHERE (profit > revenue) IS NOT TRUE)
SELECT i.* EXCLUDE (issue),
       CASE WHEN problem IN ('negative Revenue', 'profit exceeds revenue') THEN 'Finance'
            WHEN problem = 'negative Orders' THEN 'Sales Ops' ELSE 'Data Engineering' END AS owner,
       if(u.record_id IS NULL, 'open', 'resolved') AS status,
       u.record_id AS resolved_by, u.received_at AS resolved_at
FROM issues i LEFT JOIN usable u
  ON u.order_date = i.order_date AND u.region = {trim_spaces("i.region")}
 AND u.department = {trim_spaces("i.department")} AND (u.received_at <= opened_at) IS NOT TRUE
WHERE problem IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY issue ORDER BY u.received_at, u.record_id) = 1
"""

SELF_SERVICE_CERTIFIED = f"""
WITH grown AS {SALES_WITH_DELIVERIES},
runs AS (
    SELECT 1 AS run, outcome FROM (WITH {gated_refresh()} FROM run)
    UNION ALL SELECT 2, outcome FROM (WITH {gated_refresh("grown")} FROM run)),
certified AS (SELECT max(run) FROM runs WHERE outcome = 'published'),
feed AS (
    FROM sales_ops WHERE (FROM certified) = 1 UNION ALL FROM grown WHERE (FROM certified) = 2),
{staged("feed")}, {GRANTS},
everything AS (
    SELECT 'staged' AS dataset, month, region, revenue, profit, order_count FROM staged
    UNION ALL BY NAME
    SELECT 'rejected' AS dataset, strftime(order_date, '%Y-%m') AS month, region
    FROM feed WHERE {IS_REJECTED}
    UNION ALL BY NAME SELECT DISTINCT 'kpi' AS dataset, {CELL} FROM staged
    UNION ALL BY NAME SELECT month, region, revenue_target FROM kpi_targets)
SELECT user_email, month, (FROM certified) AS certified_run, staged_rows, rejected_rows, kpi_rows,
       {MEASURES}
FROM (
    SELECT user_email, month, count(*) FILTER (dataset = 'staged') AS staged_rows,
           count(*) FILTER (dataset = 'rejected') AS rejected_rows,
           count(*) FILTER (dataset = 'kpi') AS kpi_rows,
           {SUMS}, sum(revenue_target) AS revenue_target
    FROM everything JOIN grants USING (region) WHERE user_email IN {CALLERS} GROUP BY ALL)
WHERE (FROM certified) IS NOT NULL
"""
