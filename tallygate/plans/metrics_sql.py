"""DuckDB reference queries for the KPI and target jobs."""

from tallygate.plans.shared_sql import (
    CELL,
    CELLS,
    DAY_KEY,
    BASE_MEASURES,
    IS_REJECTED,
    KPIS,
    MARGIN,
    MEASURES,
    REVENUE_PER_ORDER,
    PLAN,
    STAGED,
    SUMS,
    cast_to_doubles,
    ratio,
    null_safe_equals,
    scaled_ratio,
    to_utc,
)

KPI_MONTHLY = f"WITH {KPIS} SELECT {CELL}, {MEASURES} FROM kpis"

KPI_DAILY = f"""
WITH {STAGED}
SELECT {DAY_KEY}, {BASE_MEASURES}, {MARGIN} FROM (SELECT {DAY_KEY}, {SUMS} FROM staged GROUP BY ALL)"""

KPI_ANY_GRAIN = f"""
WITH {STAGED},
sold AS (SELECT grouping({CELL}) AS unused, {CELL}, {SUMS} FROM staged GROUP BY CUBE ({CELL})),
planned AS (
    SELECT grouping({CELL}) AS unused, {CELL}, sum(revenue_target) AS revenue_target
    FROM kpi_targets GROUP BY CUBE ({CELL}))
SELECT ['month+region+department', 'month+region', 'month+department', 'month',
        'region+department', 'region', 'department', 'total'][1 + coalesce(s.unused, p.unused)]
           AS grain,
       coalesce(s.month, p.month) AS month, coalesce(s.region, p.region) AS region,
       coalesce(s.department, p.department) AS department, {MEASURES}
FROM sold s FULL JOIN planned p ON {null_safe_equals("s", "p", f"unused, {CELL}")}"""

_SLICE_FILTER = """month IN ('2025-01', '2025-02', '2025-03')
    AND department IN ('Garden', 'Hardware', 'Footwear', 'Pantry', 'Toys, Games')"""
KPI_FILTERED_SLICE = f"""
WITH {STAGED},
sold AS (SELECT region, {SUMS} FROM staged WHERE {_SLICE_FILTER} GROUP BY ALL),
planned AS (
    SELECT region, sum(revenue_target) AS revenue_target
    FROM kpi_targets WHERE {_SLICE_FILTER} GROUP BY ALL)
SELECT coalesce(s.region, p.region) AS region, {MEASURES}
FROM sold s FULL JOIN planned p ON {null_safe_equals("s", "p", "region")}"""

SQL_OVER_VIEWS = f"""
WITH {KPIS},
rejected AS (SELECT strftime(order_date, '%Y-%m') AS month FROM sales_ops WHERE {IS_REJECTED})
SELECT month,
       (SELECT count(*) FROM staged WHERE month = m.month) AS staged_rows,
       (SELECT count(*) FROM rejected WHERE month IS NOT DISTINCT FROM m.month) AS rejected_rows,
       (SELECT count(*) FROM kpis WHERE month = m.month) AS kpi_rows,
       (SELECT sum(revenue)::DOUBLE FROM kpis WHERE month = m.month) AS revenue
FROM (SELECT month FROM staged UNION FROM rejected) m"""

KPI_CATALOG_VALUES = f"""
SELECT {CELL},
       unnest(['Revenue', 'Profit', 'Profit Margin', 'Orders',
               'Revenue per Order', 'Revenue Attainment']) AS kpi,
       unnest([revenue, profit, profit_margin, order_count,
               revenue_per_order, revenue_attainment]) AS kpi_value,
       unnest(['Finance', 'Finance', 'Finance', 'Sales Ops',
               'Business Analytics', 'Business Analytics']) AS owner,
       'fact_kpi_monthly' AS dataset
FROM ({KPI_MONTHLY})"""

KPI_DEFINITION_COMPARISON = f"""
WITH {KPIS},
reported AS (
    SELECT month, region, sum(revenue) AS revenue, sum(coalesce(revenue_target, 0)) AS report_target
    FROM kpis GROUP BY ALL),
compared AS (
    SELECT *, (SELECT coalesce(sum(revenue_target), 0) FROM kpi_targets
               WHERE month = r.month AND region = r.region) AS plan_target
    FROM reported r)
SELECT month, region, {cast_to_doubles("revenue, report_target, plan_target")},
       {ratio("revenue", "report_target", 4)} AS report_attainment,
       {ratio("revenue", "plan_target", 4)} AS plan_attainment,
       (revenue >= report_target) <> (revenue >= plan_target) AS verdict_differs
FROM compared"""

KPI_PERIOD_GROWTH = f"""
WITH {CELLS}, dated AS (SELECT *, (month || '-01')::DATE AS start FROM cells)
SELECT c.month, c.region, c.department, c.revenue::DOUBLE AS revenue,
       m.revenue::DOUBLE AS prior_month_revenue, y.revenue::DOUBLE AS prior_year_revenue,
       {ratio("c.revenue - m.revenue", "m.revenue", 4)} AS month_growth,
       {ratio("c.revenue - y.revenue", "y.revenue", 4)} AS year_growth
FROM dated c
LEFT JOIN dated m ON {null_safe_equals("c", "m", "region, department")} AND m.start + INTERVAL 1 MONTH = c.start
LEFT JOIN dated y ON {null_safe_equals("c", "y", "region, department")} AND y.start + INTERVAL 1 YEAR = c.start
"""

KPI_YEAR_TO_DATE = f"""
WITH {KPIS},
sums AS (
    SELECT k.month, k.region, k.department, sum(e.revenue) AS ytd_revenue,
           sum(e.profit) AS ytd_profit, sum(e.revenue_target) AS ytd_target
    FROM kpis k JOIN kpis e
      ON {null_safe_equals("k", "e", "region, department")} AND e.month[:4] = k.month[:4] AND e.month <= k.month
    GROUP BY ALL)
SELECT {CELL}, {cast_to_doubles("ytd_revenue, ytd_profit, ytd_target")},
       {ratio("ytd_profit", "ytd_revenue", 4)} AS ytd_margin,
       {ratio("ytd_revenue", "ytd_target", 4)} AS ytd_attainment
FROM sums"""

KPI_ROLLING_28_DAYS = f"""
WITH {STAGED},
days AS (SELECT region, order_date, {SUMS} FROM staged GROUP BY ALL),
periods AS (
    SELECT d.region, d.order_date, count(*) AS active_days, {SUMS}
    FROM (SELECT region, order_date FROM days) d JOIN days e
      ON {null_safe_equals("d", "e", "region")} AND d.order_date - e.order_date BETWEEN 0 AND 27
    GROUP BY ALL)
SELECT region, order_date, active_days, {BASE_MEASURES}, {MARGIN}, {REVENUE_PER_ORDER} FROM periods"""

_PRORATED_TARGET_CENTS = scaled_ratio(
    "revenue_target::DECIMAL(28, 2) * day(order_date)", "day(last_day(order_date))", 2
)
TARGET_PACING_DAILY = f"""
WITH {STAGED}, {PLAN},
days AS (
    SELECT DISTINCT {DAY_KEY}, revenue_target, {_PRORATED_TARGET_CENTS} AS due_cents,
           sum(revenue) OVER (PARTITION BY {CELL} ORDER BY order_date) AS mtd_revenue
    FROM staged LEFT JOIN planned USING ({CELL}))
SELECT {DAY_KEY}, {cast_to_doubles("mtd_revenue, revenue_target")}, due_cents::DOUBLE / 100 AS due_revenue,
       mtd_revenue * 100 >= due_cents AS on_pace, mtd_revenue >= revenue_target AS target_reached
FROM days"""

TARGET_HISTORY = f"""
WITH {PLAN},
entries AS (
    FROM planned
    UNION ALL BY NAME
    SELECT {CELL}, revenue_target, revision_id, revised_at AS valid_from FROM target_revisions
    WHERE month || region || department IS NOT NULL
    QUALIFY revision_id = max(revision_id) OVER (PARTITION BY {CELL}, revised_at)),
changes AS (
    FROM entries WINDOW in_order AS (PARTITION BY {CELL} ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER in_order = 1
         OR revenue_target IS DISTINCT FROM lag(revenue_target) OVER in_order)
SELECT {CELL}, row_number() OVER by_time AS version, {cast_to_doubles("revenue_target")}, revision_id,
       valid_from, lead(valid_from) OVER by_time AS valid_to
FROM changes WINDOW by_time AS (PARTITION BY {CELL} ORDER BY valid_from NULLS FIRST)"""

TARGET_AS_OF_CLOSE = f"""
WITH {CELLS}, {PLAN},
newest AS (
    SELECT DISTINCT ON ({CELL}) * FROM target_revisions ORDER BY revised_at DESC, revision_id DESC),
closing AS (
    SELECT DISTINCT ON ({CELL}) * FROM target_revisions
    WHERE strftime({to_utc("revised_at")}, '%Y-%m') <= month
    ORDER BY revised_at DESC, revision_id DESC),
judged AS (
    SELECT {CELL}, revenue, newest.revenue_target AS latest_target,
           if(closing.revision_id IS NULL, planned.revenue_target, closing.revenue_target)
               AS target_at_close
    FROM cells JOIN newest USING ({CELL})
    LEFT JOIN closing USING ({CELL}) LEFT JOIN planned USING ({CELL}))
SELECT {CELL}, {cast_to_doubles("revenue, target_at_close, latest_target")},
       revenue >= target_at_close AS met_at_close, revenue >= latest_target AS met_latest
FROM judged"""
