"""DuckDB reference queries for the dashboard and report jobs."""

from tallygate.plans.shared_sql import (
    ATTAINMENT,
    CELL,
    CELLS,
    IS_REJECTED,
    KPIS,
    MARGIN,
    SALES_WITH_DELIVERIES,
    cents,
    checks,
    cast_to_doubles,
    ratio,
    null_safe_equals,
    scaled_ratio,
    staged,
)


def _divide_half_even(numerator: str, denominator: str) -> str:
    """Return SQL that divides two non-negative integers, rounding half to even."""
    quotient = f"({numerator}) // ({denominator})"
    return f"({quotient} + (2 * (({numerator}) % ({denominator})) + ({quotient}) % 2 > ({denominator}))::INT)"


def _format_decimal(unscaled: str, scale: int) -> str:
    factor = 10**scale
    return f"({unscaled} // {factor}) || '.' || lpad(({unscaled} % {factor})::TEXT, {scale}, '0')"


def _format_money(amount: str) -> str:
    abs_cents = f"abs({cents(amount)})"
    millions = _format_decimal(_divide_half_even(abs_cents, "1000000"), 2)
    thousands = _divide_half_even(abs_cents, "100000")
    return f"""'$' || if({amount} < 0, '-', '')
        || if({amount} >= 1000000, {millions} || 'M', {thousands} || 'K')"""


def _format_percent(numerator: str, denominator: str) -> str:
    tenths = _divide_half_even(
        f"1000 * abs({cents(numerator)})", f"nullif(abs({cents(denominator)}), 0)"
    )
    return f"if(sign({numerator}) * sign({denominator}) < 0, '-', '') || {_format_decimal(tenths, 1)} || '%'"


LABELS = f"""{_format_money("revenue")} AS revenue_label, {_format_money("profit")} AS profit_label,
    {_format_money("revenue_target")} AS target_label, {_format_percent("profit", "revenue")} AS margin_label,
    {_format_percent("revenue", "revenue_target")} AS attainment_label"""
TOTALS = """coalesce(sum(revenue), 0) AS revenue, sum(profit) AS profit,
    coalesce(sum(revenue_target), 0) AS revenue_target"""
_SCORECARD_METRICS = f"""{cast_to_doubles("revenue, profit, revenue_target")}, {MARGIN}, {ATTAINMENT},
    revenue >= revenue_target AS on_target"""
_MISSES = """misses AS (
    SELECT *, revenue_target - revenue AS shortfall, (month || '-01')::DATE AS start
    FROM kpis WHERE revenue < revenue_target)"""

DASHBOARD_PUBLISH = f"""
WITH {KPIS},
sections AS (
    SELECT 'total' AS section, NULL AS item, {TOTALS} FROM kpis HAVING count(*) > 0
    UNION ALL SELECT 'month', month, {TOTALS} FROM kpis GROUP BY month
    UNION ALL SELECT 'region', region, {TOTALS} FROM kpis GROUP BY region)
SELECT section, item, {LABELS}, if(revenue >= revenue_target, 'good', 'bad') AS tone
FROM sections"""

REPORT_HEADLINE = (
    f"WITH {KPIS} SELECT {_SCORECARD_METRICS} FROM (SELECT {TOTALS} FROM kpis)"
)

REPORT_MONTHLY_VS_TARGET = f"""
WITH {KPIS}
SELECT month, row_number() OVER (ORDER BY month) AS position, {cast_to_doubles("revenue, revenue_target")},
       revenue >= revenue_target AS on_target
FROM (SELECT month, {TOTALS} FROM kpis GROUP BY month)"""

REPORT_REGION_SCORECARD = f"""
WITH {KPIS}
SELECT region,
       row_number() OVER (ORDER BY r.revenue DESC, first_month, region NULLS LAST) AS position,
       {_SCORECARD_METRICS}
FROM (SELECT region, min(month) AS first_month, {TOTALS} FROM kpis GROUP BY region) r"""

REPORT_QUALITY_PANEL = f"""
WITH feed AS {SALES_WITH_DELIVERIES}, {staged("feed")}, {checks("feed")}
SELECT * EXCLUDE (passed), if(passed, 'PASS', 'FLAGGED') AS result,
       CASE WHEN passed THEN 'good' WHEN severity = 'WARNING' THEN 'warn' ELSE 'bad' END AS tone,
       (SELECT count(*) FROM feed WHERE {IS_REJECTED}) AS rejected_rows
FROM checks"""

REPORT_LABELS = f"WITH {KPIS} SELECT {CELL}, {LABELS} FROM kpis"

REPORT_TOP_SHORTFALLS = f"""
WITH {KPIS}, {_MISSES},
ranked AS (
    SELECT *, sum(shortfall) OVER (PARTITION BY month) AS month_shortfall,
           row_number() OVER (PARTITION BY month ORDER BY shortfall DESC, region, department)
               AS position
    FROM misses)
SELECT {CELL}, position, {cast_to_doubles("revenue, revenue_target, shortfall")},
       {ratio("shortfall", "month_shortfall", 4)} AS shortfall_share
FROM ranked WHERE position <= 10"""

REPORT_MISS_STREAKS = f"""
WITH {KPIS}, {_MISSES},
marked AS (
    SELECT *, lag(start) OVER (PARTITION BY region, department ORDER BY month) + INTERVAL 1 MONTH
              IS DISTINCT FROM start AS begins
    FROM misses),
runs AS (
    SELECT *, max(if(begins, month, NULL)) OVER (PARTITION BY region, department ORDER BY month)
              AS first_month
    FROM marked)
SELECT region, department, first_month, max(month) AS last_month, count(*) AS months,
       sum(shortfall)::DOUBLE AS shortfall
FROM runs GROUP BY region, department, first_month HAVING count(*) >= 3"""

_VOLUME_CENTS = scaled_ratio(
    "(n.order_count - b.order_count) * b.revenue", "b.order_count", 2
)
REPORT_REVENUE_BRIDGE = f"""
WITH {CELLS},
earlier AS (
    SELECT * REPLACE (strftime((month || '-01')::DATE + INTERVAL 1 MONTH, '%Y-%m') AS month)
    FROM cells),
effects AS (
    SELECT coalesce(n.month, b.month) AS month, coalesce(n.region, b.region) AS region,
           sum(b.revenue) AS prior_revenue, sum(n.revenue) AS revenue,
           sum(if(b.month IS NULL, n.revenue, 0)) AS opened,
           sum(if(n.month IS NULL, -b.revenue, 0)) AS closed,
           sum(coalesce({_VOLUME_CENTS}, 0))::DECIMAL(35, 0) * 0.01 AS volume_effect
    FROM cells n FULL JOIN earlier b ON {null_safe_equals("n", "b", CELL)} GROUP BY 1, 2)
SELECT month, region, {cast_to_doubles("prior_revenue, revenue, opened, closed, volume_effect")},
       (revenue - prior_revenue - opened - closed - volume_effect)::DOUBLE AS per_order_effect
FROM effects WHERE revenue IS NOT NULL AND prior_revenue IS NOT NULL"""

REPORT_PEER_BENCHMARK = f"""
WITH {CELLS}, margins AS (SELECT *, {MARGIN} FROM cells WHERE revenue > 0 AND profit IS NOT NULL)
SELECT {CELL}, profit_margin,
       {ratio("sum(profit) OVER alike", "sum(revenue) OVER alike", 4)} AS peer_margin,
       count(*) OVER alike AS peers, rank() OVER (alike ORDER BY profit_margin DESC) AS margin_rank
FROM margins WINDOW alike AS (PARTITION BY month, department)"""
