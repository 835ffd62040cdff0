"""DuckDB reference queries for the data quality and reconciliation jobs."""

from tallygate.plans.shared_sql import (
    CELL,
    CELLS,
    DAY_KEY,
    IS_REJECTED,
    IS_VALID,
    KPIS,
    SALES_OUTPUT_COLUMNS,
    SALES,
    SALES_WITH_DELIVERIES,
    STAGED,
    TARGETS_WITH_REVISIONS,
    checks,
    cast_to_doubles,
    kpis,
    ratio,
    staged,
    trim_spaces,
    to_utc,
    select_valid_rows,
)

RECONCILIATION = """reconciliation AS (
    SELECT *, coalesce(abs(staged_revenue - published_revenue) < 0.05, false) AS passed
    FROM (SELECT (SELECT sum(revenue) FROM staged) AS staged_revenue,
                 (SELECT sum(revenue) FROM kpis) AS published_revenue))"""

QUALITY_REPORT = f"WITH {STAGED}, {checks()} SELECT * FROM checks"

QUALITY_BY_REGION = f"""
WITH feed AS {SALES_WITH_DELIVERIES}, {staged("feed")},
placed AS (
    SELECT *, strftime(order_date, '%Y-%m') AS month, {trim_spaces("region")} AS place,
           row_number() OVER (PARTITION BY {SALES}) AS nth
    FROM feed)
SELECT *, if(check_name ^@ 'staging', 'BLOCKING', 'WARNING') AS severity, count(*) AS failed_rows
FROM (
    SELECT month, place AS region, 'raw: missing OrderDate' AS check_name
        FROM placed WHERE order_date IS NULL
    UNION ALL SELECT month, place, 'raw: negative Revenue' FROM placed WHERE revenue < 0
    UNION ALL SELECT month, place, 'raw: duplicate rows' FROM placed WHERE nth > 1
    UNION ALL SELECT month, region, 'staging: null keys'
        FROM staged WHERE region || department IS NULL
    UNION ALL SELECT month, region, 'staging: duplicate grain (Date+Region+Department)'
        FROM staged GROUP BY month, {DAY_KEY} HAVING count(*) > 1
    UNION ALL SELECT month, region, 'staging: profit exceeds revenue'
        FROM staged WHERE profit > revenue
    UNION ALL SELECT month, region, 'targets: region-month without a target'
        FROM staged ANTI JOIN kpi_targets USING ({CELL}) GROUP BY {CELL})
GROUP BY ALL"""

QUALITY_GATE_BY_DELIVERY = f"""
WITH records AS (SELECT DISTINCT * FROM sales_deliveries),
staged AS (
    SELECT *, row_number() OVER (PARTITION BY delivery_id, {DAY_KEY}) AS nth
    FROM (SELECT DISTINCT delivery_id, {SALES} FROM {select_valid_rows("records")})),
loaded AS (
    SELECT delivery_id, count(*) AS records, count(*) FILTER {IS_REJECTED} AS rejected_rows
    FROM records GROUP BY ALL),
counted AS (
    SELECT delivery_id, records, rejected_rows, count(nth) AS staged_rows,
           count(nth) - count(region || department) AS null_keys,
           count(*) FILTER (nth = 2) AS duplicate_grain,
           count(*) FILTER (profit > revenue) AS profit_over_revenue
    FROM loaded LEFT JOIN staged USING (delivery_id) GROUP BY ALL)
SELECT *, null_keys + duplicate_grain + profit_over_revenue = 0 AS passed FROM counted"""

QUALITY_BLOCKING_ROWS = f"""
WITH feed AS {SALES_WITH_DELIVERIES},
keyed AS (
    SELECT *, count(*) OVER (PARTITION BY {DAY_KEY}) AS rows_at_key
    FROM (SELECT DISTINCT {SALES} FROM {select_valid_rows("feed")}))
SELECT check_name, {SALES_OUTPUT_COLUMNS}, rows_at_key FROM (
    SELECT 'staging: null keys' AS check_name, * FROM keyed WHERE region || department IS NULL
    UNION ALL
    SELECT 'staging: duplicate grain (Date+Region+Department)', * FROM keyed WHERE rows_at_key > 1
    UNION ALL
    SELECT 'staging: profit exceeds revenue', * FROM keyed WHERE profit > revenue)"""

QUALITY_TREND_BY_SOURCE = f"""
SELECT *, {ratio("rejected_rows", "raw_rows", 4)} AS reject_rate FROM (
    SELECT strftime(order_date, '%Y-%m') AS month, data_source, count(*) AS raw_rows,
           count(*) FILTER {IS_REJECTED} AS rejected_rows,
           count(*) - count(DISTINCT row({SALES})) AS duplicate_rows,
           count(*) FILTER (revenue IS NULL OR profit IS NULL OR order_count IS NULL)
               AS null_number_rows,
           count(*) FILTER (region <> {trim_spaces("region")} OR department <> {trim_spaces("department")})
               AS padded_rows
    FROM sales_ops GROUP BY ALL)"""

CHECK_MISSING_TARGETS = f"""
WITH {CELLS}
SELECT {CELL}, staged_rows, {cast_to_doubles("revenue")} FROM cells ANTI JOIN kpi_targets USING ({CELL})"""

CHECK_TARGET_ROWS = rf"""
WITH {CELLS},
groups AS (
    SELECT {CELL}, count(*) AS target_rows,
           (regexp_full_match(month, '\d{{4}}-(0[1-9]|1[012])') AND region = {trim_spaces("region")}
               AND department = {trim_spaces("department")}) IS NOT TRUE AS bad_key,
           count(*) FILTER (revenue_target > 0) < count(*) AS bad_amount
    FROM kpi_targets GROUP BY ALL)
SELECT groups.*, staged_rows IS NOT NULL AS has_sales FROM groups LEFT JOIN cells USING ({CELL})
WHERE target_rows > 1 OR bad_key OR bad_amount OR NOT has_sales"""

CHECK_MISSING_DAYS = f"""
WITH {STAGED},
days AS (
    SELECT *, lead(order_date) OVER (PARTITION BY region, department ORDER BY order_date) AS resumed
    FROM (SELECT DISTINCT {DAY_KEY} FROM staged))
SELECT region, department, order_date + 1 AS gap_start, resumed - 1 AS gap_end,
       resumed - order_date - 1 AS missing_days
FROM days WHERE missing_days >= 7"""

DELIVERY_LATENESS = f"""
WITH lags AS (
    SELECT data_source, received - order_date AS lag,
           date_trunc('month', received) > date_trunc('month', order_date) AS after_month,
           count(*) OVER (PARTITION BY data_source ORDER BY received - order_date) AS up_to,
           count(*) OVER (PARTITION BY data_source) AS size
    FROM (SELECT DISTINCT *, {to_utc("received_at")}::DATE AS received FROM sales_deliveries)
    WHERE order_date IS NOT NULL)
SELECT data_source, count(*) AS records,
       min(lag) FILTER (up_to >= 0.50 * size) AS median_lag_days,
       min(lag) FILTER (up_to >= 0.95 * size) AS p95_lag_days,
       max(lag) AS max_lag_days, count(*) FILTER (after_month) AS after_month_records
FROM lags GROUP BY ALL"""

AUDIT_ROW_COUNTS = f"""
WITH {CELLS}
SELECT count(*) AS raw_rows, (SELECT count(*) FROM staged) AS staged_rows,
       count(*) FILTER {IS_REJECTED} AS rejected_rows,
       count(*) FILTER {IS_VALID} - (SELECT count(*) FROM staged) AS duplicate_rows,
       count(*) FILTER ({IS_REJECTED} IS NULL) AS unclassified_rows,
       (SELECT count(*) FROM cells) AS kpi_rows
FROM sales_ops"""

RECONCILE_REVENUE = f"""
WITH {KPIS}, {RECONCILIATION}
SELECT {cast_to_doubles("staged_revenue, published_revenue")}, passed FROM reconciliation"""

RECONCILE_BY_CELL = f"""
WITH {CELLS}, targets AS {TARGETS_WITH_REVISIONS}, {kpis(targets="targets")},
matches AS (SELECT {CELL}, count(*) AS target_rows FROM targets GROUP BY ALL)
SELECT {CELL}, target_rows, cells.revenue::DOUBLE AS staged_revenue,
       kpis.revenue::DOUBLE AS published_revenue, (kpis.revenue - cells.revenue)::DOUBLE AS gap
FROM cells JOIN kpis USING ({CELL}) JOIN matches USING ({CELL})
WHERE kpis.revenue <> cells.revenue"""
